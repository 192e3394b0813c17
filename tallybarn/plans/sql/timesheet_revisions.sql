-- Entries that were edited or deleted between pulls.
-- uses: timesheet_sightings
WITH seen AS (
    SELECT *, coalesce(duration, 0) AS worked,
        lag(coalesce(duration, 0)) OVER (PARTITION BY tenant, timesheet_id ORDER BY pulled_on) AS worked_before
    FROM timesheet_sightings
)
SELECT tenant, tenant_short || s.timesheet_id AS timesheet_id,
    min(pulled_on) AS first_pull, max(pulled_on) AS last_pull,
    arg_min(worked, pulled_on) AS first_seconds, arg_max(worked, pulled_on) AS last_seconds,
    count(*) FILTER (worked <> worked_before) AS edits, NOT bool_or(survives) AS is_deleted
FROM seen s GROUP BY tenant, tenant_short, s.timesheet_id HAVING edits > 0 OR is_deleted
