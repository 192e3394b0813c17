-- Rows and total of each segment family's extracts.
-- uses: gold_ledger, budget_vs_actual, income_statement
WITH exported (dataset, pillar, amount) AS (
    SELECT 'gold_ledger', pillar, amount_display FROM gold_ledger
    UNION ALL SELECT 'budget_vs_actual', pillar, amount_cad FROM budget_vs_actual
    UNION ALL SELECT 'income_statement', pillar, amount_display FROM income_statement
), extracts AS (
    SELECT dataset, unnest(['Grain', 'Cattle', 'Seed', 'Produce']) AS family
    FROM (VALUES ('gold_ledger'), ('budget_vs_actual'), ('income_statement')) AS datasets (dataset)
)
SELECT x.dataset, x.family, count(e.dataset) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28, 8) AS total
FROM extracts x LEFT JOIN exported e ON e.dataset = x.dataset AND contains(e.pillar, x.family)
GROUP BY ALL
