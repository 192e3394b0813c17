-- What landed per tenant and expected source.
-- uses: tenants, report_leaves
WITH expected (source_table, source_name) AS (
    SELECT 'documents', unnest([
        'Invoice', 'SalesReceipt', 'CreditMemo', 'Bill', 'VendorCredit', 'Purchase', 'Deposit', 'JournalEntry'])
    UNION ALL SELECT 'lists', unnest(['Account', 'Class', 'Department', 'Term'])
    UNION ALL SELECT 'pages', unnest(['Customer', 'Vendor', 'Item', 'Employee'])
    UNION ALL SELECT 'reports', unnest(['PL', 'GL', 'AP', 'AR'])
), arrived (source_table, tenant, source_name, readable, held) AS (
    SELECT 'documents', tenant, entity, true, 1 FROM txn_documents
    UNION ALL SELECT 'lists', tenant, entity, true, 1 FROM setup_lists
    UNION ALL
    SELECT 'pages', tenant, entity, json_valid(body), json_array_length(if(json_valid(body), body, NULL))
    FROM entity_pages
    UNION ALL
    SELECT 'reports', tenant, report, json_valid(body),
        (SELECT count(*) FROM report_leaves l WHERE l.file_id = f.file_id)
    FROM report_files f
)
SELECT tenant, source_name, count(readable) AS landed, count(*) FILTER (NOT readable) AS unreadable,
    coalesce(sum(held), 0)::BIGINT AS records, records = 0 AS is_missing
FROM (SELECT * FROM tenants, expected) LEFT JOIN arrived USING (source_table, tenant, source_name)
GROUP BY tenant, source_name
