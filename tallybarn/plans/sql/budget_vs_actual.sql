-- Budget lines and monthly actuals, stacked.
-- uses: budget_lines, monthly_actuals, general_rules
WITH stacked AS (
    SELECT *, regexp_replace(location_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS place
    FROM (SELECT *, 'Budget' AS data_type FROM budget_lines UNION ALL BY NAME SELECT * FROM monthly_actuals)
)
SELECT data_type, place AS location_name,
    coalesce(
        CASE WHEN place IS NULL THEN 'Missing' END,
        (SELECT arg_min(r.outcome, r.rule_no) FROM general_rules r
         WHERE r.rule_set = 'pillar'
           AND (r.fits_all OR place = r.exact OR lower(place) LIKE r.pattern ESCAPE '!')),
        'Unclassified') AS pillar,
    acc_num, acc_id, fiscal_year, month_name, amount_cad::DECIMAL(28, 8) AS amount_cad,
    1.3567::DECIMAL(12, 6) AS fx_rate
FROM stacked
