-- Which dashboard tables the checks let through.
-- uses: gold_refresh_run, check_allocation, check_grain, sheet_lines
WITH periods AS (
    SELECT line_no, TRY_CAST(c[list_position(h, 'START')] AS DATE) AS first_day,
        TRY_CAST(c[list_position(h, 'END')] AS DATE) AS last_day
    FROM sheet_lines WHERE sheet = 'pay_periods' AND first_day <= last_day
), failed (check_name) AS (
    SELECT 'single_fx' FROM ledger_postings WHERE ledger = 'PL' HAVING count(DISTINCT fx_rate) > 1
    UNION SELECT 'allocation' FROM check_allocation WHERE NOT passed
    UNION SELECT 'pay_periods' FROM periods a JOIN periods b
        ON a.line_no < b.line_no AND a.first_day <= b.last_day AND b.first_day <= a.last_day
    UNION SELECT check_name FROM check_grain WHERE NOT passed
), blocked AS (
    SELECT check_name, unnest(CASE
        WHEN check_name = 'single_fx' THEN ['gold_ledger', 'allocated_ledger', 'monthly_actuals', 'budget_vs_actual',
            'income_statement', 'payroll_cost', 'pay_period_dimension', 'workforce_summary']
        WHEN check_name = 'allocation' THEN ['allocated_ledger']
        WHEN check_name = 'statement' THEN ['income_statement']
        WHEN check_name = 'pay_periods'
            THEN ['payroll_cost', 'pay_period_dimension', 'labour_hours', 'workforce_summary']
        WHEN check_name LIKE 'payroll%' THEN ['payroll_cost', 'pay_period_dimension', 'workforce_summary']
        ELSE ['labour_hours', 'workforce_summary'] END) AS table_name
    FROM failed
)
SELECT table_name, count(check_name) = 0 AS published, string_agg(check_name, ',' ORDER BY check_name) AS blocked_by,
    if(published, any_value(row_count), NULL) AS row_count
FROM gold_refresh_run LEFT JOIN blocked USING (table_name)
GROUP BY table_name
