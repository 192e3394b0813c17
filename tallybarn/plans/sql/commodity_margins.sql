-- Gross margin by commodity, location and fiscal year.
-- uses: gold_ledger, gold_accounts, unit_rollup
SELECT fiscal_year, location_name, commodity,
    coalesce(sum(amount_display) FILTER (profit_type = 'Sales Revenue'), 0)::DECIMAL(28, 8) AS revenue,
    coalesce(sum(amount_display) FILTER (profit_type = 'Cost of Goods Sold'), 0)::DECIMAL(28, 8) AS goods_cost,
    (revenue - goods_cost)::DECIMAL(28, 8) AS gross_margin, gross_margin / unit AS margin_per_unit,
    rank() OVER (PARTITION BY fiscal_year, location_name ORDER BY gross_margin DESC)::INT AS margin_rank
FROM gold_ledger JOIN gold_accounts USING (acc_id) LEFT JOIN unit_rollup USING (location_name)
WHERE profit_type IN ('Sales Revenue', 'Cost of Goods Sold')
GROUP BY fiscal_year, location_name, commodity, unit
