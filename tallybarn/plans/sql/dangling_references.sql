-- The ids in use that no landed master record has.
-- uses: newest_documents, real_lines, timesheet_sightings, listed_records, keyed_records
WITH current_lines AS (
    SELECT * FROM real_lines SEMI JOIN newest_documents USING (doc_seq)
), parties (tenant, used_on, kind, record_id) AS (
    SELECT tenant, txn_date, party_type, party_ref FROM newest_documents
    UNION ALL SELECT tenant, txn_date, l.journal.party_type, l.journal.party_ref FROM current_lines
    UNION ALL SELECT tenant, txn_date, l.deposit.party_type, l.deposit.party_ref FROM current_lines
), used (tenant, used_on, entity, record_id) AS (
    SELECT tenant, txn_date, unnest(['Account', 'Account', 'Class', 'Customer', 'Department', 'Term', 'Vendor']),
        unnest([ap_account_ref, bank_account_ref, class_ref, customer_ref, department_ref, sales_term_ref, vendor_ref])
    FROM newest_documents
    UNION ALL
    SELECT tenant, txn_date,
        unnest(['Account', 'Account', 'Account', 'Class', 'Class', 'Class', 'Customer', 'Department', 'Item', 'Item']),
        unnest([l.account_expense.account_ref, l.journal.account_ref, l.deposit.account_ref,
                l.sales_item.class_ref, l.account_expense.class_ref, l.journal.class_ref,
                l.account_expense.customer_ref, l.journal.department_ref,
                l.sales_item.item_ref, l.item_expense.item_ref])
    FROM current_lines
    UNION ALL
    SELECT tenant, used_on,
        CASE lower(kind) WHEN 'vendor' THEN 'Vendor' WHEN 'customer' THEN 'Customer' WHEN 'employee' THEN 'Employee'
            ELSE 'Untyped party' END,
        record_id
    FROM parties
    UNION ALL
    SELECT tenant, work_date, unnest(['users', 'jobcodes']), unnest([user_id, jobcode_id])
    FROM timesheet_sightings WHERE survives
), known (tenant, entity, record_id) AS (
    SELECT tenant, entity, list_id FROM setup_lists
    UNION SELECT tenant, entity, r ->> 'Id' FROM listed_records
    UNION SELECT tenant, entity, id FROM keyed_records
)
SELECT tenant, entity, record_id, count(*) AS uses, min(used_on) AS first_used, max(used_on) AS last_used
FROM used ANTI JOIN known USING (tenant, entity, record_id)
WHERE record_id IS NOT NULL
GROUP BY ALL
