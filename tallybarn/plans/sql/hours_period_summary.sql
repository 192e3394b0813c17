-- Hours worked per location and pay period.
-- uses: labour_hours, unit_rollup
SELECT location_name, pp_name, pillar, fiscal_year, coalesce(sum(hours), 0) AS total_hours,
    unit, total_hours / unit * 26 AS hours_per_unit
FROM labour_hours LEFT JOIN unit_rollup USING (location_name)
WHERE location_name IS NOT NULL AND pp_name IS NOT NULL
GROUP BY location_name, pp_name, pillar, fiscal_year, unit
