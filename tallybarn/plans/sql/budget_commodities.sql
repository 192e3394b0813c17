-- The commodity of each budget account label.
-- uses: general_rules
WITH classified AS (
    SELECT account_label, count(*) AS line_count,
        coalesce(
            (SELECT arg_min(r.outcome, r.rule_no) FROM general_rules r
             WHERE r.rule_set = 'commodity'
               AND (r.fits_all OR account_label = r.exact OR lower(account_label) LIKE r.pattern ESCAPE '!')),
            'Others') AS found
    FROM budget_rows WHERE account_label IS NOT NULL GROUP BY account_label
)
SELECT account_label,
    coalesce(
        (SELECT arg_min(r.outcome, r.rule_no) FROM general_rules r
         WHERE r.rule_set = 'budget_commodity'
           AND (r.fits_all OR found = r.exact OR lower(found) LIKE r.pattern ESCAPE '!')),
        found) AS commodity,
    line_count
FROM classified
