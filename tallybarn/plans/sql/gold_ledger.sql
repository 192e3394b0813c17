-- The curated profit-and-loss ledger.
-- uses: override_steps, ledger_revalue, dim_account, rules
WITH placed AS (
    SELECT p.row_id, s.tenant, p.txn_date, s.fiscal_year, monthname(p.txn_date) AS month_name, p.txn_id,
        s.location_raw, s.place AS location_name, s.pillar, p.class_name, p.memo,
        coalesce(
            (SELECT arg_min(r.outcome, r.rule_no) FROM rules r
             WHERE r.rule_set = 'reroute_id'
               AND (r.fits_all OR p.acc_id = r.exact OR lower(p.acc_id) LIKE r.pattern ESCAPE '!')
               AND (r.tenant IS NULL OR r.tenant = s.tenant)
               AND (r.from_year IS NULL OR r.from_year <= s.fiscal_year)),
            p.acc_id) AS acc_id,
        p.acc_num, p.amount, v.amount_adj, v.amount_cad
    FROM ledger_postings p
    JOIN ledger_revalue v USING (row_id)
    JOIN override_steps s ON s.stored_tenant = p.tenant AND s.fiscal_year = year(p.txn_date + INTERVAL 2 MONTH)
        AND s.stored_name IS NOT DISTINCT FROM p.location_name
    WHERE p.ledger = 'PL' AND s.is_last
)
SELECT *,
    CASE WHEN acc_id IN (
        SELECT acc_id FROM dim_account WHERE profit_type IN (
            'Cost of Goods Sold', 'Direct Operating Expenses', 'Operating Overheads', 'Other Expense'))
        THEN -amount_cad ELSE amount_cad END AS amount_display,
    'ORIGINAL' AS record_type
FROM placed
