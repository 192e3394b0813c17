-- The last day of every month that the general ledger spans.
SELECT last_day(unnest(generate_series(date_trunc('month', min(txn_date)), max(txn_date), INTERVAL 1 MONTH)))
    AS month_end
FROM ledger_postings WHERE ledger = 'GL'
