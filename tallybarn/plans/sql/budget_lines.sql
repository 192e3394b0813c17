-- All budgets as monthly lines in Canadian dollars.
-- uses: rules
WITH RECURSIVE cells AS (
    SELECT location_name AS place, substr(file_name, 9, 4)::INT AS fiscal_year, currency,
        string_split(account_label, ' ')[1] || string_split(account_label, ' ')[2] AS acc_num,
        unnest(['November', 'December', 'January', 'February', 'March', 'April',
                'May', 'June', 'July', 'August', 'September', 'October']) AS month_name,
        unnest([november, december, january, february, march, april,
                may, june, july, august, september, october]) AS cell
    FROM budget_rows
    WHERE regexp_full_match(file_name, 'budgets_[0-9]{4}\.csv') AND location_name IS DISTINCT FROM 'Ostwick'
), renamings AS (
    SELECT *, row_number() OVER (ORDER BY rule_no) AS step FROM rules WHERE rule_set = 'legacy_location'
), legacy AS (
    SELECT 0::BIGINT AS step, location_name AS place, acc_num, fiscal_year, month_name, amount_cad
    FROM budget_rows
    WHERE file_name = 'budget_long.csv' AND location_name IS DISTINCT FROM 'Yarrowmere (grain)'
    UNION ALL
    SELECT r.step,
        CASE WHEN (r.fits_all OR place = r.exact OR lower(place) LIKE r.pattern ESCAPE '!')
            AND r.tenant IS NULL AND (r.from_year IS NULL OR r.from_year <= fiscal_year)
            THEN r.outcome ELSE place END,
        acc_num, fiscal_year, month_name, amount_cad
    FROM legacy l JOIN renamings r ON r.step = l.step + 1
), stacked AS (
    SELECT place, acc_num, fiscal_year, month_name, amount_cad::DECIMAL(24, 8) AS amount_cad
    FROM legacy WHERE step = (SELECT count(*) FROM renamings)
    UNION ALL
    SELECT
        coalesce(
            (SELECT arg_min(r.outcome, r.rule_no) FROM rules r
             WHERE r.rule_set = 'budget_location'
               AND (r.fits_all OR place = r.exact OR lower(place) LIKE r.pattern ESCAPE '!')
               AND r.tenant IS NULL
               AND (r.from_year IS NULL OR r.from_year <= fiscal_year)),
            place),
        acc_num, fiscal_year, month_name,
        (cell::DECIMAL(24, 2) * CASE currency WHEN 'USD' THEN 1.3567 ELSE 1 END)::DECIMAL(24, 8)
    FROM cells WHERE cell <> 0
), rerouted AS (
    SELECT *,
        coalesce(
            (SELECT arg_min(r.outcome, r.rule_no) FROM rules r
             WHERE r.rule_set = 'reroute_num'
               AND (r.fits_all OR acc_num = r.exact OR lower(acc_num) LIKE r.pattern ESCAPE '!')
               AND r.tenant IS NULL
               AND (r.from_year IS NULL OR r.from_year <= fiscal_year)),
            acc_num) AS new_num
    FROM stacked
)
SELECT place AS location_name, new_num AS acc_num,
    coalesce(
        (SELECT arg_min(tenant || list_id, record_no) FROM setup_lists
         WHERE entity = 'Account' AND active AND acct_num NOT IN ('', 'None', 'nan')
           AND tenant || acct_num = new_num),
        'Unsuccessful') AS acc_id,
    fiscal_year, month_name, amount_cad
FROM rerouted
