-- The timesheet table after all pulls.
-- uses: timesheet_sightings
SELECT tenant, week_of, tenant_short || timesheet_id AS timesheet_id, tenant_short, pulled_on,
    tenant_short || user_id AS user_id, tenant_short || jobcode_id AS jobcode_id, work_date,
    TRY_CAST(left(start_time, 19) AS TIMESTAMP) AS start_at, TRY_CAST(left(end_time, 19) AS TIMESTAMP) AS end_at,
    duration, duration / 3600 AS hours, tz, entry_state, entry_type, on_the_clock, notes, last_modified,
    tenant_short || created_by_user_id AS created_by_user_id
FROM timesheet_sightings WHERE survives
