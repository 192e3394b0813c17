-- What fresh reports change in the stored profit-and-loss ledger.
-- uses: silver_profit_loss
WITH fresh AS (
    SELECT tenant, txn_id, acc_id, count(*) AS n, sum(amount) AS amount
    FROM silver_profit_loss WHERE txn_id IS NOT NULL GROUP BY ALL
), kept AS (
    SELECT tenant, txn_id, acc_id, count(*) AS n, sum(amount) AS amount
    FROM ledger_postings p
    WHERE ledger = 'PL' AND txn_id IS NOT NULL AND date_trunc('quarter', txn_date) IN (
        SELECT date_trunc('quarter', f.txn_date) FROM silver_profit_loss f WHERE f.tenant = p.tenant)
    GROUP BY ALL
)
SELECT tenant, txn_id, acc_id,
    CASE WHEN k.n IS NULL THEN 'added' WHEN f.n IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    coalesce(k.n, 0) AS stored_rows, coalesce(f.n, 0) AS fresh_rows,
    coalesce(k.amount, 0)::DECIMAL(28, 2) AS stored_amount, coalesce(f.amount, 0)::DECIMAL(28, 2) AS fresh_amount,
    (fresh_amount - stored_amount)::DECIMAL(28, 2) AS difference
FROM kept k FULL JOIN fresh f USING (tenant, txn_id, acc_id)
WHERE stored_rows <> fresh_rows OR difference <> 0
