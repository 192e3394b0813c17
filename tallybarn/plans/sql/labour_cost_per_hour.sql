-- Payroll cost against hours per location and pay period.
-- uses: payroll_period_summary, hours_period_summary
WITH paid AS (
    SELECT location_name, pp_name, sum(total_cost)::DECIMAL(28, 8) AS total_cost
    FROM payroll_period_summary GROUP BY ALL
), worked AS (
    SELECT location_name, pp_name, sum(total_hours) AS total_hours FROM hours_period_summary GROUP BY ALL
)
SELECT location_name, pp_name, total_cost, total_hours, total_cost / nullif(total_hours, 0) AS cost_per_hour,
    CASE WHEN total_hours IS NULL THEN 'payroll_only' WHEN total_cost IS NULL THEN 'hours_only'
        ELSE 'both' END AS coverage
FROM paid FULL JOIN worked USING (location_name, pp_name)
