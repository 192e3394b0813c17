-- Rows and total of every dashboard table.
-- uses: gold_accounts, gold_ledger, allocated_ledger, monthly_actuals, budget_vs_actual, income_statement
-- uses: unit_table, payroll_cost, pay_period_dimension, labour_hours, workforce_summary, bank_activity
WITH written (table_name, row_count, total) AS (
    SELECT 'gold_ledger', count(*), coalesce(sum(amount_display), 0) FROM gold_ledger
    UNION ALL SELECT 'allocated_ledger', count(*), coalesce(sum(amount_display), 0) FROM allocated_ledger
    UNION ALL SELECT 'monthly_actuals', count(*), coalesce(sum(amount_cad), 0) FROM monthly_actuals
    UNION ALL SELECT 'budget_vs_actual', count(*), coalesce(sum(amount_cad), 0) FROM budget_vs_actual
    UNION ALL SELECT 'income_statement', count(*), coalesce(sum(amount_display), 0) FROM income_statement
    UNION ALL SELECT 'payroll_cost', count(*), coalesce(sum(amount_display), 0) FROM payroll_cost
    UNION ALL SELECT 'bank_activity', count(*), coalesce(sum(amount::DECIMAL(24, 8)), 0) FROM bank_activity
    UNION ALL SELECT 'gold_accounts', count(*), NULL FROM gold_accounts
    UNION ALL SELECT 'unit_table', count(*), NULL FROM unit_table
    UNION ALL SELECT 'pay_period_dimension', count(*), NULL FROM pay_period_dimension
    UNION ALL SELECT 'labour_hours', count(*), NULL FROM labour_hours
    UNION ALL SELECT 'workforce_summary', count(*), NULL FROM workforce_summary
)
SELECT table_name, row_count, total::DECIMAL(28, 8) AS total FROM written
