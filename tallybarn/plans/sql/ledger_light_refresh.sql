-- The stored ledgers with their tails replaced by the recent quarters' reports.
-- uses: silver_profit_loss, silver_general_ledger, ledger_revalue
WITH batch AS (
    SELECT * FROM (
        SELECT *, 'PL' AS ledger FROM silver_profit_loss
        UNION ALL BY NAME
        SELECT *, 'GL' AS ledger FROM silver_general_ledger
    )
    WHERE file_id IN (
        SELECT file_id FROM report_files WHERE year(report_date) = 2026 OR report_date = DATE '2025-10-01')
)
SELECT 'batch' AS origin, file_id AS source_id, leaf_no, ledger, tenant, txn_date, txn_type, txn_id, acc_id,
    location_name, memo, amount, amount_adj, amount_cad, fx_rate
FROM batch
UNION ALL
SELECT 'stored', p.row_id, 0, p.ledger, p.tenant, p.txn_date, p.txn_type, p.txn_id, p.acc_id,
    p.location_name, p.memo, p.amount, r.amount_adj, r.amount_cad, r.fx_rate
FROM ledger_postings p JOIN ledger_revalue r USING (row_id)
WHERE coalesce(
    p.txn_date < (SELECT min(b.txn_date) FROM batch b WHERE b.ledger = p.ledger AND b.tenant = p.tenant), true)
