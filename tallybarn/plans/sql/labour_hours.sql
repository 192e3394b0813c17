-- Timesheets with worker, job, location, segment and pay period.
-- uses: time_ingest_run, time_users_upsert, jobcodes_upsert, group_locations, pay_days, rules
WITH described AS (
    SELECT tenant, week_of, timesheet_id, work_date, user_id, full_name, group_id, group_name, job_name,
        job_type, location_detail, location_name AS place, hours,
        year(work_date + INTERVAL 2 MONTH)::INT AS own_year
    FROM time_ingest_run
    LEFT JOIN time_users_upsert USING (tenant, user_id)
    LEFT JOIN jobcodes_upsert USING (tenant, jobcode_id)
    LEFT JOIN group_locations USING (tenant, group_id)
), shifted AS (
    SELECT *,
        coalesce(
            (SELECT arg_min(r.outcome, r.rule_no) FROM rules r
             WHERE r.rule_set = 'pay_shift'
               AND (r.fits_all OR place = r.exact OR lower(place) LIKE r.pattern ESCAPE '!')
               AND (r.tenant IS NULL OR r.tenant = d.tenant)
               AND (r.from_year IS NULL OR r.from_year <= own_year))::INT,
            5) AS shift_days
    FROM described d
), placed AS (
    SELECT *,
        if(pp_name IS NULL, own_year, max(own_year) OVER (PARTITION BY shift_days, pp_name)) AS fiscal_year
    FROM shifted LEFT JOIN pay_days ON pay_day = work_date - shift_days
    WHERE work_date - shift_days >= DATE '2021-12-20'
), moved AS (
    SELECT *,
        coalesce(
            (SELECT arg_min(r.outcome, r.rule_no) FROM rules r
             WHERE r.rule_set = 'user_location'
               AND (r.fits_all OR user_id = r.exact OR lower(user_id) LIKE r.pattern ESCAPE '!')
               AND (r.tenant IS NULL OR r.tenant = p.tenant)
               AND (r.from_year IS NULL OR r.from_year <= fiscal_year)),
            place) AS location_name
    FROM placed p
)
SELECT tenant, week_of, timesheet_id, work_date, user_id, full_name, group_id, group_name, job_name, job_type,
    location_detail, location_name,
    coalesce(CASE WHEN location_name IS NOT NULL THEN nullif(
        (SELECT arg_min(r.outcome, r.rule_no) FROM rules r
         WHERE r.rule_set = 'pillar'
           AND (r.fits_all OR location_name = r.exact OR lower(location_name) LIKE r.pattern ESCAPE '!')
           AND (r.tenant IS NULL OR r.tenant = m.tenant)
           AND (r.from_year IS NULL OR r.from_year <= fiscal_year)),
        'Missing') END, 'Unclassified') AS pillar,
    shift_days, pp_name, pp_num, cycle_year, fiscal_year, hours
FROM moved m
