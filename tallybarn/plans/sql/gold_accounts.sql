-- The account table with each account's commodity.
-- uses: dim_account, rules
SELECT record_no, tenant, acc_id, acc_num, acc_name, active, accounting_type, profit_type, category, subcategory,
    coalesce(
        (SELECT arg_min(r.outcome, r.rule_no) FROM rules r
         WHERE r.rule_set = 'commodity'
           AND (r.fits_all OR acc_name = r.exact OR lower(acc_name) LIKE r.pattern ESCAPE '!')
           AND (r.tenant IS NULL OR r.tenant = a.tenant)
           AND r.from_year IS NULL),
        'Others') AS commodity
FROM dim_account a
