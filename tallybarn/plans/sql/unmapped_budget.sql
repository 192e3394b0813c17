-- Budgeted money that reaches no account.
-- uses: budget_lines
SELECT location_name, fiscal_year, acc_num, sum(amount_cad)::DECIMAL(28, 8) AS amount_cad, count(*) AS line_count
FROM budget_lines b
WHERE acc_id = 'Unsuccessful' AND b.amount_cad > 0
    AND location_name IS NOT NULL AND fiscal_year IS NOT NULL AND acc_num IS NOT NULL
GROUP BY ALL
