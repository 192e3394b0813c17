-- The location of each work group.
-- uses: time_groups_replace, rules
WITH placed AS (
    SELECT tenant, group_id, group_name,
        (SELECT arg_max(r.outcome, r.rule_no) FROM rules r
         WHERE r.rule_set = 'group_location'
           AND (r.fits_all OR group_name = r.exact OR lower(group_name) LIKE r.pattern ESCAPE '!')
           AND (r.tenant IS NULL OR r.tenant = g.tenant)
           AND r.from_year IS NULL) AS location_detail
    FROM time_groups_replace g
)
SELECT *,
    coalesce(
        (SELECT arg_min(r.outcome, r.rule_no) FROM rules r
         WHERE r.rule_set = 'ranch_parent'
           AND (r.fits_all OR location_detail = r.exact OR lower(location_detail) LIKE r.pattern ESCAPE '!')
           AND (r.tenant IS NULL OR r.tenant = p.tenant)
           AND r.from_year IS NULL),
        location_detail) AS location_name
FROM placed p
