-- Each timesheet entry once per pull, and whether that pull is the latest with entries in its week.
WITH seen AS (
    SELECT *, date_trunc('week', work_date)::DATE AS week_of,
        regexp_replace(tenant, '[^A-Z]', '', 'g') AS tenant_short
    FROM timesheet_pulls
    WHERE pulled_on - dayofweek(pulled_on)::INT - work_date BETWEEN 0 AND 20
    QUALIFY row_number() OVER (PARTITION BY tenant, pulled_on, timesheet_id ORDER BY page_id DESC) = 1
)
SELECT *, pulled_on = max(pulled_on) OVER (PARTITION BY tenant, week_of) AS survives FROM seen
