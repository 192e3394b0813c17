-- The exchange rates that each stored ledger carries.
SELECT ledger, fx_rate, count(*) AS postings, min(txn_date) AS first_date, max(txn_date) AS last_date,
    count(*) OVER (PARTITION BY ledger) = 1 AS is_single
FROM ledger_postings GROUP BY ledger, fx_rate
