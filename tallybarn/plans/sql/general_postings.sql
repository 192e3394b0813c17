-- The general ledger's postings with their account's first record.
-- uses: dim_account
SELECT p.row_id, p.tenant, p.country, p.txn_date, p.party_id, coalesce(p.amount, 0) AS amount,
    a.classification, a.account_type, a.accounting_type, a.profit_type, a.category
FROM ledger_postings p
LEFT JOIN (SELECT DISTINCT ON (acc_id) * FROM dim_account ORDER BY acc_id, record_no) a USING (acc_id)
WHERE ledger = 'GL'
