-- Actuals against budget, monthly and to date.
-- uses: income_statement
WITH dated AS (
    SELECT *, list_position([
        'November', 'December', 'January', 'February', 'March', 'April',
        'May', 'June', 'July', 'August', 'September', 'October'], month_name) AS fiscal_month
    FROM income_statement WHERE fiscal_month IS NOT NULL
), grid AS (
    SELECT DISTINCT fiscal_year, location_name, profit_type, unnest(range(1, 13))::INT AS fiscal_month
    FROM dated WHERE fiscal_year IN (SELECT fiscal_year FROM dated WHERE data_type = 'Budget')
), monthly AS (
    SELECT fiscal_year, location_name, profit_type, fiscal_month,
        coalesce(sum(amount_display) FILTER (data_type = 'Budget'), 0)::DECIMAL(28, 8) AS budget,
        coalesce(sum(amount_display) FILTER (data_type = 'Actual'), 0)::DECIMAL(28, 8) AS actual
    FROM grid LEFT JOIN dated USING (fiscal_year, location_name, profit_type, fiscal_month) GROUP BY ALL
)
SELECT *, (actual - budget)::DECIMAL(28, 8) AS variance,
    (sum(budget) OVER to_date)::DECIMAL(28, 8) AS budget_ytd,
    (sum(actual) OVER to_date)::DECIMAL(28, 8) AS actual_ytd,
    (actual_ytd - budget_ytd)::DOUBLE / nullif(abs(budget_ytd), 0) AS variance_ytd_ratio
FROM monthly
WINDOW to_date AS (PARTITION BY fiscal_year, location_name, profit_type ORDER BY fiscal_month)
