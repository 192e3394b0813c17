-- The raw and renamed location for each tenant, fiscal year and stored location of the profit-and-loss ledger.
-- uses: rules
WITH used AS (
    SELECT DISTINCT tenant, year(txn_date + INTERVAL 2 MONTH)::INT AS fiscal_year, location_name AS stored_name
    FROM ledger_postings WHERE ledger = 'PL'
), forced AS (
    SELECT *,
        coalesce(
            (SELECT arg_min(r.outcome, r.rule_no) FROM rules r
             WHERE r.rule_set = 'forced_location'
               AND (r.fits_all OR u.tenant = r.exact OR lower(u.tenant) LIKE r.pattern ESCAPE '!')
               AND (r.tenant IS NULL OR r.tenant = u.tenant)
               AND (r.from_year IS NULL OR r.from_year <= fiscal_year)),
            stored_name) AS location_raw
    FROM used u
)
SELECT * EXCLUDE (filled),
    coalesce(
        (SELECT arg_min(r.outcome, r.rule_no) FROM rules r
         WHERE r.rule_set = 'ledger_location'
           AND (r.fits_all OR filled = r.exact OR lower(filled) LIKE r.pattern ESCAPE '!')
           AND (r.tenant IS NULL OR r.tenant = f.tenant)
           AND (r.from_year IS NULL OR r.from_year <= fiscal_year)),
        filled) AS renamed
FROM (SELECT *, coalesce(location_raw, 'Missing') AS filled FROM forced) f
