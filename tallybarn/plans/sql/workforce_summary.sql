-- Payroll and hours by period, location and segment.
-- uses: payroll_period_summary, hours_period_summary
WITH by_period AS (
    SELECT 'Payroll' AS measure_mode, 1 AS summary_level, fiscal_year, pillar, location_name, pp_name,
        total_cost::DOUBLE AS total_amount, cost_per_unit AS amount_per_unit, 1::BIGINT AS period_count
    FROM payroll_period_summary
    UNION ALL
    SELECT 'Hours', 1, fiscal_year, pillar, location_name, pp_name, total_hours, hours_per_unit, 1
    FROM hours_period_summary
), by_location AS (
    SELECT measure_mode, fiscal_year, pillar, location_name, avg(amount_per_unit) AS rate, count(*) AS periods
    FROM by_period GROUP BY ALL
)
SELECT * FROM by_period
UNION ALL
SELECT measure_mode, 2, fiscal_year, pillar, location_name, NULL, NULL, rate, periods FROM by_location
UNION ALL
SELECT measure_mode, 3, fiscal_year, pillar, NULL, NULL, NULL, avg(rate), sum(periods)::BIGINT
FROM by_location GROUP BY measure_mode, fiscal_year, pillar
