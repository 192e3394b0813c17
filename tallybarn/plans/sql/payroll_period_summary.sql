-- Payroll cost per location and pay period.
-- uses: payroll_cost, unit_rollup
SELECT location_name, pp_name, pillar, fiscal_year, sum(amount_display)::DECIMAL(28, 8) AS total_cost,
    unit, total_cost / unit * 26 AS cost_per_unit
FROM payroll_cost LEFT JOIN unit_rollup USING (location_name)
WHERE pp_name IS NOT NULL
GROUP BY location_name, pp_name, pillar, fiscal_year, unit
