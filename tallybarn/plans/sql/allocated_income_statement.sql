-- The yearly income statement per segment, before and after the cattle allocation.
-- uses: allocated_ledger, dim_account, derived_lines
WITH base AS (
    SELECT fiscal_year, pillar, profit_type, false AS is_derived,
        coalesce(sum(amount_display) FILTER (record_type = 'ORIGINAL'), 0)::DECIMAL(28, 8) AS amount_before,
        sum(amount_display)::DECIMAL(28, 8) AS amount_after
    FROM allocated_ledger JOIN dim_account USING (acc_id)
    WHERE fiscal_year >= 2021 AND accounting_type = 'Income Statement'
    GROUP BY ALL
)
SELECT * FROM base
UNION ALL
SELECT fiscal_year, pillar, line, true,
    sum(amount_before * weight)::DECIMAL(28, 8), sum(amount_after * weight)::DECIMAL(28, 8)
FROM (
    SELECT *, (profit_type IN added)::INT - (profit_type IN subtracted)::INT AS weight FROM base, derived_lines
)
GROUP BY ALL
