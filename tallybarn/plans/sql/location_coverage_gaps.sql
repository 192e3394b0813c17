-- Locations that one source has and another lacks.
-- uses: ledger_places, budget_lines, monthly_actuals, payroll_period_summary, hours_period_summary
-- uses: unit_rollup, rules, general_rules
WITH standalone AS (
    SELECT location_name FROM unit_rollup
    WHERE NOT
        (SELECT count(*) > 0 FROM general_rules r
         WHERE r.rule_set = 'ranch_parent'
           AND (r.fits_all OR location_name = r.exact OR lower(location_name) LIKE r.pattern ESCAPE '!'))
), latest_budget AS (
    SELECT * FROM budget_lines WHERE fiscal_year = (SELECT max(fiscal_year) FROM budget_lines)
), gaps (gap, location_name) AS (
    SELECT 'ledger_not_known', renamed FROM ledger_places p
    WHERE NOT
        (SELECT count(*) > 0 FROM rules r
         WHERE r.rule_set = 'known_location'
           AND (r.fits_all OR renamed = r.exact OR lower(renamed) LIKE r.pattern ESCAPE '!')
           AND (r.tenant IS NULL OR r.tenant = p.tenant)
           AND (r.from_year IS NULL OR r.from_year <= fiscal_year))
    UNION SELECT 'budget_not_actual', location_name
    FROM budget_lines ANTI JOIN monthly_actuals USING (location_name)
    UNION SELECT 'actual_not_budget', location_name
    FROM monthly_actuals ANTI JOIN latest_budget USING (location_name)
    UNION SELECT 'payroll_not_units', location_name
    FROM payroll_period_summary ANTI JOIN unit_rollup USING (location_name)
    UNION SELECT 'hours_not_units', location_name
    FROM hours_period_summary ANTI JOIN unit_rollup USING (location_name)
    UNION SELECT 'units_not_payroll', location_name
    FROM standalone ANTI JOIN payroll_period_summary USING (location_name)
    UNION SELECT 'units_not_hours', location_name
    FROM standalone ANTI JOIN hours_period_summary USING (location_name)
)
SELECT * FROM gaps WHERE location_name IS NOT NULL
