-- Bills, credits, purchases and deposits against their control account's postings.
-- uses: newest_documents, line_totals
WITH docs AS (
    SELECT tenant, entity, tenant || doc_id AS txn_id,
        tenant || if(entity IN ('Bill', 'VendorCredit'), ap_account_ref, bank_account_ref) AS control_acc_id,
        line_total
    FROM newest_documents JOIN line_totals USING (doc_seq)
    WHERE entity IN ('Bill', 'VendorCredit', 'Purchase', 'Deposit')
), posted AS (
    SELECT d.*, count(row_id) AS postings, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS ledger_total
    FROM docs d
    LEFT JOIN ledger_postings p ON p.ledger = 'GL' AND p.txn_id = d.txn_id AND p.acc_id = d.control_acc_id
    GROUP BY ALL
)
SELECT *,
    CASE WHEN postings = 0 THEN 'not_posted'
        WHEN abs(abs(line_total) - abs(ledger_total)) <= 0.01 THEN 'matched' ELSE 'differs' END AS status
FROM posted
