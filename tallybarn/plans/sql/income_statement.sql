-- The monthly income statement per location, for budget and actuals.
-- uses: budget_vs_actual, dim_account, derived_lines
WITH base AS (
    SELECT fiscal_year, month_name, location_name, data_type, profit_type, false AS is_derived, pillar,
        coalesce(sum(amount_cad), 0)::DECIMAL(28, 8) AS amount_display
    FROM budget_vs_actual JOIN dim_account USING (acc_id)
    WHERE accounting_type = 'Income Statement'
        AND fiscal_year IS NOT NULL AND month_name IS NOT NULL AND location_name IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM base
UNION ALL
SELECT fiscal_year, month_name, location_name, data_type, line, true, pillar,
    sum(amount_display * ((profit_type IN added)::INT - (profit_type IN subtracted)::INT))::DECIMAL(28, 8)
FROM base, derived_lines GROUP BY ALL
