-- Work groups without a location, and their hours.
-- uses: group_locations, labour_hours
SELECT tenant, g.group_name, count(DISTINCT group_id) AS group_count, coalesce(sum(hours), 0) AS hours
FROM group_locations g LEFT JOIN labour_hours USING (tenant, group_id)
WHERE g.location_detail IS NULL
GROUP BY tenant, g.group_name
