-- The payroll postings in their pay periods.
-- uses: gold_ledger, dim_account, pay_days, rules
WITH RECURSIVE wage_accounts AS (
    SELECT acc_id FROM dim_account a
    WHERE category IN ('Wages and benefits - direct', 'Wages and benefits - overhead') OR
        (SELECT count(*) > 0 FROM rules r
         WHERE r.rule_set = 'payroll_account'
           AND (r.fits_all OR acc_num = r.exact OR lower(acc_num) LIKE r.pattern ESCAPE '!')
           AND (r.tenant IS NULL OR r.tenant = a.tenant)
           AND r.from_year IS NULL)
), wages AS (
    SELECT *,
        coalesce(
            (SELECT arg_min(r.outcome, r.rule_no) FROM rules r
             WHERE r.rule_set = 'pay_shift'
               AND (r.fits_all OR location_name = r.exact OR lower(location_name) LIKE r.pattern ESCAPE '!')
               AND (r.tenant IS NULL OR r.tenant = g.tenant)
               AND (r.from_year IS NULL OR r.from_year <= fiscal_year))::INT,
            5) AS shift_days
    FROM gold_ledger g
    WHERE acc_id IN (FROM wage_accounts) AND NOT contains(lower(coalesce(memo, '')), 'accrual')
), overrides AS (
    SELECT *, row_number() OVER (ORDER BY rule_no) AS step FROM rules WHERE rule_set = 'payroll_override'
), states AS (
    SELECT 0::BIGINT AS step, row_id, tenant, txn_date, acc_id, location_name, pillar, shift_days,
        pp_name, pp_num, cycle_year,
        if(pp_name IS NULL, fiscal_year, max(fiscal_year) OVER (PARTITION BY shift_days, pp_name)) AS fiscal_year,
        amount_display
    FROM wages LEFT JOIN pay_days ON pay_day = txn_date - shift_days
    WHERE txn_date - shift_days >= DATE '2021-12-20'
    UNION ALL
    SELECT * EXCLUDE (outcome, changed) REPLACE (
        step + 1 AS step, if(changed = 'tenant', outcome, tenant) AS tenant,
        if(changed = 'location_name', outcome, location_name) AS location_name,
        if(changed = 'pillar', outcome, pillar) AS pillar)
    FROM (
        SELECT s.*, r.outcome,
            CASE WHEN (r.fits_all OR location_name = r.exact OR lower(location_name) LIKE r.pattern ESCAPE '!')
                AND (r.tenant IS NULL OR r.tenant = s.tenant)
                AND (r.from_year IS NULL OR r.from_year <= fiscal_year) THEN r.set_field END AS changed
        FROM states s JOIN overrides r ON r.step = s.step + 1
    )
)
SELECT * EXCLUDE (step) FROM states WHERE step = (SELECT count(*) FROM overrides)
