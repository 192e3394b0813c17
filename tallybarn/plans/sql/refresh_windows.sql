-- The quarterly report slices of every tenant, and the edits that a light load misses.
-- uses: tenants, newest_documents
WITH slices AS (
    SELECT tenant,
        unnest(generate_series(DATE '2018-10-01', DATE '2026-01-01', INTERVAL 3 MONTH))::DATE AS slice_start
    FROM tenants
)
SELECT s.tenant, slice_start, (slice_start + INTERVAL 3 MONTH)::DATE - 1 AS slice_end,
    slice_start >= DATE '2024-10-01' AS in_light_pull, slice_start >= DATE '2025-10-01' AS in_light_load,
    count(doc_id) AS doc_count,
    count(*) FILTER (year(timezone('UTC', updated_at)) > year(slice_start) + (month(slice_start) = 10)::INT)
        AS missed_edits
FROM slices s
LEFT JOIN newest_documents d ON d.tenant = s.tenant AND date_trunc('quarter', txn_date) = slice_start
GROUP BY s.tenant, slice_start
