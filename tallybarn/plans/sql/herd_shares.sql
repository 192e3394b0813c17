-- Cow-calf and feedlot shares of each mixed site.
-- uses: sheet_lines, general_rules
WITH herd AS (
    SELECT *, c[list_position(h, 'Location')] AS place FROM sheet_lines WHERE sheet = 'herd'
), counts AS (
    SELECT line_no, place, month_start, strftime(month_start, '%Y-%b') AS header,
        TRY_CAST(c[list_position(h, header)] AS DOUBLE) AS counted
    FROM (
        SELECT *, unnest(generate_series(DATE '2025-03-01', DATE '2026-02-01', INTERVAL 1 MONTH)) AS month_start
        FROM herd
    )
), usable AS (
    SELECT header FROM counts GROUP BY month_start, header
    HAVING 3 * count(*) FILTER (isfinite(counted)) > count(*)
    ORDER BY month_start DESC LIMIT 1
), renamed AS (
    SELECT line_no, CASE WHEN isfinite(counted) THEN counted END AS counted,
        coalesce(
            (SELECT arg_min(r.outcome, r.rule_no) FROM general_rules r
             WHERE r.rule_set = 'herd_location'
               AND (r.fits_all OR place = r.exact OR lower(place) LIKE r.pattern ESCAPE '!')),
            place) AS location_name
    FROM counts WHERE header = (FROM usable)
), herds AS (
    SELECT * FROM renamed QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY line_no) = 1
), sites AS (
    SELECT match_text AS site, arg_min(outcome, rule_no) AS base_name
    FROM business_rules WHERE rule_set = 'mixed_site' GROUP BY match_text
)
SELECT site, base_name, (FROM usable) AS inventory_month, cc.counted AS head, hd.counted AS head_days,
    CASE WHEN head >= 0 AND head_days >= 0 AND head + head_days > 0
        THEN 365 * head / (365 * head + head_days) END::DECIMAL(13, 12) AS cc_share,
    (1 - cc_share)::DECIMAL(13, 12) AS hd_share
FROM sites
LEFT JOIN herds cc ON cc.location_name = base_name || ' (CC)'
LEFT JOIN herds hd ON hd.location_name = base_name || ' (HD)'
