-- Whether descriptive columns add groups to the summaries.
-- uses: income_statement, payroll_period_summary, hours_period_summary
WITH per_key (check_name, variants) AS (
    SELECT 'statement', count(DISTINCT pillar) FROM income_statement WHERE NOT is_derived
    GROUP BY fiscal_year, month_name, location_name, data_type, profit_type
    UNION ALL
    SELECT 'payroll_period', count(DISTINCT (pillar, fiscal_year))
    FROM payroll_period_summary GROUP BY location_name, pp_name
    UNION ALL
    SELECT 'hours_period', count(DISTINCT (pillar, fiscal_year))
    FROM hours_period_summary GROUP BY location_name, pp_name
    UNION ALL
    SELECT 'payroll_location', count(DISTINCT pillar)
    FROM payroll_period_summary GROUP BY location_name, fiscal_year
    UNION ALL
    SELECT 'hours_location', count(DISTINCT pillar)
    FROM hours_period_summary GROUP BY location_name, fiscal_year
), checks (check_name) AS (
    SELECT unnest(['statement', 'payroll_period', 'hours_period', 'payroll_location', 'hours_location'])
)
SELECT check_name, count(variants) AS key_groups, coalesce(sum(variants), 0)::BIGINT AS full_groups,
    count(*) FILTER (variants > 1) AS split_keys, split_keys = 0 AS passed
FROM checks LEFT JOIN per_key USING (check_name) GROUP BY check_name
