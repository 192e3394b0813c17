-- The pay periods that carry payroll.
-- uses: payroll_cost
SELECT pp_name, max(pp_num) AS pp_num, max(cycle_year) AS cycle_year,
    max(p.fiscal_year) AS fiscal_year, min(p.fiscal_year) AS earliest_fiscal_year
FROM payroll_cost p WHERE pp_name IS NOT NULL GROUP BY pp_name
