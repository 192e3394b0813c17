-- The monthly actuals before and after every tenant's reported quarters have replaced the stored ones.
-- uses: silver_profit_loss, gold_ledger
WITH restated AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM (
        SELECT * EXCLUDE (row_id) FROM ledger_postings stored
        WHERE ledger = 'PL' AND NOT EXISTS (
            FROM silver_profit_loss fresh
            WHERE fresh.tenant = stored.tenant
                AND date_trunc('quarter', fresh.txn_date) = date_trunc('quarter', stored.txn_date))
        UNION ALL BY NAME
        SELECT * EXCLUDE (amount_adj, amount_cad), 'PL' AS ledger FROM silver_profit_loss)
), rebuilt AS (
    WITH ledger_postings AS (FROM restated) FROM {{gold_ledger}}
)
SELECT location_name, acc_num, acc_id, fiscal_year, month_name,
    (sum(amount_display) FILTER (NOT is_after))::DECIMAL(28, 8) AS amount_before,
    (sum(amount_display) FILTER (is_after))::DECIMAL(28, 8) AS amount_after,
    count(*) FILTER (NOT is_after) AS postings_before, count(*) FILTER (is_after) AS postings_after
FROM (SELECT *, false AS is_after FROM gold_ledger UNION ALL SELECT *, true FROM rebuilt)
WHERE fiscal_year >= 2021 AND acc_id IS NOT NULL AND acc_num IS NOT NULL GROUP BY ALL
