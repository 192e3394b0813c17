-- The monthly actuals at the default rate and at the one chosen from the quotes.
-- uses: fx_rate_selection, gold_ledger
WITH spot AS (
    SELECT coalesce(arg_max(rate, rate_date), 1.3567)::DECIMAL(12, 6) AS rate
    FROM fx_rate_selection WHERE pair = 'USDCAD' AND rate_date <= DATE '2026-03-10'
)
SELECT location_name, acc_num, acc_id, fiscal_year, month_name,
    sum(amount_display)::DECIMAL(28, 8) AS amount_before,
    sum(if(amount_display = amount_cad, amount_adj, -amount_adj)::DECIMAL(24, 2)
        * CASE country WHEN 'USA' THEN (FROM spot) ELSE 1 END)::DECIMAL(28, 8) AS amount_after,
    1.3567::DECIMAL(12, 6) AS rate_before, (FROM spot) AS rate_after
FROM gold_ledger JOIN (SELECT row_id, country FROM ledger_postings) USING (row_id)
WHERE fiscal_year >= 2021 AND acc_id IS NOT NULL AND acc_num IS NOT NULL
GROUP BY location_name, acc_num, acc_id, fiscal_year, month_name
