-- The monthly actuals once all postings have arrived.
-- uses: gold_ledger
SELECT location_name, acc_num, acc_id, fiscal_year, month_name,
    sum(amount_display)::DECIMAL(28, 8) AS amount_cad, count(*) AS postings, max(txn_date) AS last_txn_date
FROM gold_ledger WHERE fiscal_year >= 2021 GROUP BY ALL
