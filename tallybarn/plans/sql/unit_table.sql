-- The cleaned sheet of location sizes.
-- uses: sheet_lines, general_rules
WITH typed AS (
    SELECT line_no, TRY_CAST(c[list_position(h, 'Unit')] AS DOUBLE) AS size,
        nullif(regexp_replace(
            c[list_position(h, 'Location')], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS place
    FROM sheet_lines WHERE sheet = 'units'
), renamed AS (
    SELECT line_no, size,
        coalesce(
            (SELECT arg_min(r.outcome, r.rule_no) FROM general_rules r
             WHERE r.rule_set = 'unit_location'
               AND (r.fits_all OR t.place = r.exact OR lower(t.place) LIKE r.pattern ESCAPE '!')),
            t.place) AS place
    FROM typed t
)
SELECT line_no, place AS location_name, CASE WHEN isfinite(size) THEN size END AS unit,
    coalesce(
        CASE WHEN place IS NULL THEN 'Missing' END,
        (SELECT arg_min(r.outcome, r.rule_no) FROM general_rules r
         WHERE r.rule_set = 'pillar'
           AND (r.fits_all OR place = r.exact OR lower(place) LIKE r.pattern ESCAPE '!')),
        'Unclassified') AS pillar
FROM renamed
