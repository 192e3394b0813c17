-- One row per line and linked transaction of invoices, sales receipts and bills.
-- uses: fact_sales_lines, fact_payable_lines
WITH booked AS (
    SELECT doc_seq, line_pos, tenant, entity, txn_id, acc_id FROM fact_sales_lines WHERE entity <> 'CreditMemo'
    UNION ALL
    SELECT doc_seq, line_pos, tenant, entity, txn_id, acc_id FROM fact_payable_lines WHERE entity = 'Bill'
), links AS (
    SELECT doc_seq, generate_subscripts(linked_txn, 1)::INT AS link_pos, unnest(linked_txn) AS link
    FROM txn_documents
)
SELECT doc_seq, line_pos, link_pos, tenant, entity, txn_id,
    tenant || link.txn_id AS linked_id, link.txn_type AS linked_type, acc_id
FROM booked JOIN links USING (doc_seq)
WHERE link.txn_id IS NOT NULL
