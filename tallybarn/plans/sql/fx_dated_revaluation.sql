-- US results at the spot rate and at each day's own rate.
-- uses: ledger_revalue, fx_rate_selection
SELECT tenant, date_trunc('month', txn_date)::DATE AS month_start, count(*) AS postings,
    sum(amount_adj)::DECIMAL(28, 2) AS amount_usd, sum(amount_cad)::DECIMAL(28, 8) AS cad_at_spot,
    sum(amount_adj::DECIMAL(24, 2) * coalesce(rate, 1.3567))::DECIMAL(28, 8) AS cad_at_date,
    (cad_at_spot - cad_at_date)::DECIMAL(28, 8) AS fx_effect
FROM ledger_revalue
ASOF LEFT JOIN (SELECT * FROM fx_rate_selection WHERE pair = 'USDCAD') ON txn_date >= rate_date
WHERE ledger = 'PL' AND country = 'USA'
GROUP BY tenant, month_start
