-- Weekly hours per worker once all pulls have arrived.
-- uses: timesheet_sightings
SELECT tenant, week_of, user_id, pulled_on, count(*) AS entries, coalesce(sum(duration), 0) / 3600 AS hours
FROM timesheet_sightings WHERE survives GROUP BY ALL
