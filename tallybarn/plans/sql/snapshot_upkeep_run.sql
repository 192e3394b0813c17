-- The snapshots of items, parties and aging, and those that the default retention keeps on 2026-03-10.
-- uses: dim_item, dim_customer, dim_vendor, aging_snapshots
WITH stored (table_name, series, snapshot) AS (
    SELECT 'aging_snapshots', report, report_date FROM aging_snapshots
    UNION ALL SELECT 'dim_item_snapshots', NULL, date_trunc('month', pulled_on)::DATE FROM dim_item
    UNION ALL SELECT 'dim_customer_snapshots', NULL, date_trunc('month', pulled_on)::DATE FROM dim_customer
    UNION ALL SELECT 'dim_vendor_snapshots', NULL, date_trunc('month', pulled_on)::DATE FROM dim_vendor
)
SELECT table_name, series, snapshot, count(*) AS row_count,
    DATE '2026-03-10' - snapshot < 35
        OR snapshot = max(snapshot) OVER (PARTITION BY table_name, series, year(snapshot))
        OR (snapshot = max(snapshot) OVER (PARTITION BY table_name, series, year(snapshot), month(snapshot))
            AND date_diff('month', snapshot, DATE '2026-03-10') < 13) AS is_kept
FROM stored GROUP BY table_name, series, snapshot
