-- Pairs of a worker's entries that overlap in time.
-- uses: time_ingest_run
SELECT tenant, user_id, a.timesheet_id AS first_id, a.week_of AS first_week,
    b.timesheet_id AS second_id, b.week_of AS second_week, greatest(a.start_at, b.start_at) AS overlap_start,
    date_diff('second', overlap_start, least(a.end_at, b.end_at)) AS overlap_seconds
FROM time_ingest_run a JOIN time_ingest_run b USING (tenant, user_id)
WHERE a.timesheet_id < b.timesheet_id AND a.start_at < a.end_at AND b.start_at < b.end_at
    AND a.start_at < b.end_at AND b.start_at < a.end_at
