-- Country and report layout of every tenant that has reports.
-- uses: rules
SELECT t.tenant,
    coalesce(
        (SELECT arg_min(r.outcome, r.rule_no) FROM rules r
         WHERE r.rule_set = 'country'
           AND (r.fits_all OR t.tenant = r.exact OR lower(t.tenant) LIKE r.pattern ESCAPE '!')
           AND (r.tenant IS NULL OR r.tenant = t.tenant)
           AND r.from_year IS NULL),
        'Canada') AS country,
    coalesce(
        (SELECT arg_min(r.outcome, r.rule_no) FROM rules r
         WHERE r.rule_set = 'layout'
           AND (r.fits_all OR t.tenant = r.exact OR lower(t.tenant) LIKE r.pattern ESCAPE '!')
           AND (r.tenant IS NULL OR r.tenant = t.tenant)
           AND r.from_year IS NULL),
        'full') AS layout
FROM (SELECT DISTINCT tenant FROM report_files) t
