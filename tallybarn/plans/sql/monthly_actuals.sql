-- The curated ledger by location, account and fiscal month.
-- uses: gold_ledger
SELECT location_name, acc_num, acc_id, fiscal_year, month_name, 'Actual' AS data_type,
    sum(amount_display)::DECIMAL(28, 8) AS amount_cad
FROM gold_ledger WHERE fiscal_year >= 2021 AND acc_id IS NOT NULL AND acc_num IS NOT NULL GROUP BY ALL
