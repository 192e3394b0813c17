-- The monthly trial balance.
WITH general AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start FROM ledger_postings WHERE ledger = 'GL'
), grid AS (
    SELECT tenant, acc_id,
        unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (
        SELECT tenant, acc_id, min(month_start) AS first_month, max(max(month_start)) OVER () AS last_month
        FROM general GROUP BY tenant, acc_id
    )
), monthly AS (
    SELECT tenant, acc_id, month_start, count(row_id) AS postings, coalesce(sum(amount), 0) AS moved,
        sum(moved) OVER (PARTITION BY tenant, acc_id ORDER BY month_start) AS closing
    FROM grid LEFT JOIN general USING (tenant, acc_id, month_start) GROUP BY tenant, acc_id, month_start
)
SELECT tenant, acc_id, month_start, postings, (closing - moved)::DECIMAL(28, 2) AS opening_balance,
    moved::DECIMAL(28, 2) AS movement, closing::DECIMAL(28, 2) AS closing_balance
FROM monthly
