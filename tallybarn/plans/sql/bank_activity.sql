-- The past year's bank postings with the account and category behind each.
-- uses: activity_account_map, dim_account, rules
WITH postings AS (
    SELECT p.* REPLACE (if(p.txn_type IN ('Cheque Expense', 'Check'), 'Expense', p.txn_type) AS txn_type),
        b.currency_id AS bank_currency
    FROM ledger_postings p JOIN dim_account b USING (acc_id)
    WHERE ledger = 'GL' AND txn_date >= DATE '2025-03-01' AND b.account_type = 'Bank'
), matched AS (
    SELECT p.*, if(txn_type = 'Transfer', split_acc_id, m.acc_id) AS activity_acc_id,
        coalesce(txn_type = 'Sales Tax Payment', false) AS is_tax, coalesce(amount >= 0, false) AS is_positive,
        CASE WHEN txn_type IS DISTINCT FROM 'Transfer' THEN NULL
            WHEN split_acc ILIKE '%visa%' THEN 'Visa Payment'
            WHEN split_acc ILIKE '%due%' THEN 'Bank Transfer'
            ELSE 'Other Transfer' END AS transfer_type
    FROM postings p LEFT JOIN activity_account_map m USING (txn_id, txn_type)
), described AS (
    SELECT m.*, a.acc_num AS activity_num, a.acc_name AS activity_name, a.profit_type, a.category,
        (SELECT count(*) > 0 FROM rules r
         WHERE r.rule_set = 'transfer_account'
           AND (r.fits_all OR activity_acc_id = r.exact OR lower(activity_acc_id) LIKE r.pattern ESCAPE '!')
           AND (r.tenant IS NULL OR r.tenant = m.tenant)
           AND r.from_year IS NULL) AS is_internal,
        (SELECT arg_min(r.outcome, r.rule_no) FROM rules r
         WHERE r.rule_set = 'bank_category'
           AND (r.fits_all OR a.acc_num = r.exact OR lower(a.acc_num) LIKE r.pattern ESCAPE '!')
           AND (r.tenant IS NULL OR r.tenant = m.tenant)
           AND r.from_year IS NULL) AS ruled_category
    FROM matched m LEFT JOIN dim_account a ON a.acc_id = m.activity_acc_id
)
SELECT row_id, tenant, txn_date, txn_type, txn_id, acc_id AS bank_acc_id, bank_currency, amount,
    if(is_positive, 'Positive', 'Negative') AS amount_sign, memo, transfer_type, activity_acc_id,
    if(is_tax, 'Manual Adjustment', activity_num) AS activity_acc_num,
    if(is_tax, 'Manual Adjustment', activity_name) AS activity_acc_name,
    CASE WHEN is_tax THEN if(is_positive, 'Other Operating Revenue', 'Operating Overheads')
        WHEN is_internal THEN 'Asset' ELSE profit_type END AS profit_type,
    CASE WHEN is_tax THEN if(is_positive, 'Miscellaneous income', 'Office and miscellaneous')
        WHEN ruled_category IS NOT NULL THEN ruled_category
        WHEN transfer_type = 'Bank Transfer' THEN 'Bank Transfer'
        WHEN is_internal THEN 'Transfer' ELSE category END AS category
FROM described
