-- The divisor of each location.
-- uses: unit_table, general_rules
WITH places AS (
    SELECT location_name, unit,
        (SELECT arg_min(r.outcome, r.rule_no) FROM general_rules r
         WHERE r.rule_set = 'ranch_parent'
           AND (r.fits_all OR location_name = r.exact OR lower(location_name) LIKE r.pattern ESCAPE '!')) AS parent
    FROM unit_table WHERE location_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY line_no) = 1
), rolled AS (
    SELECT p.location_name, count(m.location_name)::INT AS members,
        CASE WHEN p.location_name IN (SELECT outcome FROM business_rules WHERE rule_set = 'ranch_parent')
            THEN coalesce(sum(m.unit), 0) ELSE p.unit END AS size
    FROM places p LEFT JOIN places m ON m.parent = p.location_name AND m.location_name <> p.location_name
    GROUP BY p.location_name, p.unit
)
SELECT location_name, CASE size WHEN 0 THEN 1 ELSE size END AS unit, members FROM rolled
