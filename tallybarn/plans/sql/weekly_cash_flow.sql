-- Weekly money in and out of the bank accounts.
-- uses: bank_activity
WITH weekly AS (
    SELECT tenant, bank_currency, date_trunc('week', txn_date)::DATE AS week_of,
        coalesce(category, 'Unexplained') AS category, count(*) AS postings,
        coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28, 2) AS inflow,
        coalesce(sum(-amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS outflow
    FROM bank_activity GROUP BY ALL
)
SELECT *, (inflow - outflow)::DECIMAL(28, 2) AS net_flow,
    (sum(inflow - outflow) OVER to_date)::DECIMAL(28, 2) AS net_to_date
FROM weekly
WINDOW to_date AS (PARTITION BY tenant, bank_currency, category ORDER BY week_of)
