-- Each tenant's ten largest creditors and debtors.
-- uses: aging_snapshots
WITH latest AS (
    SELECT *, open_balance::DECIMAL(24, 2) * CASE country WHEN 'USA' THEN 1.3567 ELSE 1 END AS cad
    FROM aging_snapshots QUALIFY report_date = max(report_date) OVER (PARTITION BY report, tenant)
), parties AS (
    SELECT report, tenant, party_id, report_date, count(*) AS open_items,
        coalesce(sum(cad), 0)::DECIMAL(28, 8) AS open_cad,
        coalesce(sum(cad) FILTER (due_date < report_date), 0)::DECIMAL(28, 8) AS overdue_cad,
        min(due_date) AS oldest_due
    FROM latest WHERE party_id IS NOT NULL GROUP BY ALL
)
SELECT report, tenant, party_id, report_date,
    row_number() OVER (PARTITION BY report, tenant ORDER BY open_cad DESC, party_id)::INT AS party_rank,
    open_items, open_cad, overdue_cad, oldest_due
FROM parties QUALIFY party_rank <= 10
