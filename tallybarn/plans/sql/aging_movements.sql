-- Open items that differ between neighbouring snapshots.
-- uses: aging_snapshots
WITH steps AS (
    SELECT report, tenant, report_date AS from_date,
        lead(report_date) OVER days AS to_date, whole AND lead(whole) OVER days AS complete
    FROM (
        SELECT report, tenant, report_date, bool_and(json_valid(body)) AS whole
        FROM report_files WHERE report IN ('AP', 'AR') GROUP BY ALL HAVING bool_or(json_valid(body))
    )
    WINDOW days AS (PARTITION BY report, tenant ORDER BY report_date)
    QUALIFY to_date IS NOT NULL
), balances AS (
    SELECT report, tenant, from_date, to_date, complete, report_date, txn_id, coalesce(sum(open_balance), 0) AS owed
    FROM aging_snapshots JOIN steps USING (report, tenant) WHERE txn_id IS NOT NULL GROUP BY ALL
)
SELECT report, tenant, from_date, to_date, txn_id,
    CASE WHEN a.owed IS NULL THEN 'opened' WHEN b.owed IS NULL THEN 'closed' ELSE 'changed' END AS movement,
    coalesce(a.owed, 0)::DECIMAL(28, 2) AS balance_before, coalesce(b.owed, 0)::DECIMAL(28, 2) AS balance_after,
    complete
FROM (SELECT * FROM balances WHERE report_date = from_date) a
FULL JOIN (SELECT * FROM balances WHERE report_date = to_date) b
    USING (report, tenant, from_date, to_date, complete, txn_id)
WHERE a.owed IS DISTINCT FROM b.owed
