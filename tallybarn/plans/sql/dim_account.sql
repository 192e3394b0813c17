-- All tenants' accounts with their reporting levels.
-- uses: setup_records, account_classes
WITH chart AS (
    SELECT *, CASE WHEN acct_num NOT IN ('', 'None', 'nan') THEN tenant || acct_num END AS acc_num
    FROM setup_records WHERE entity = 'Account'
)
SELECT a.record_no, a.tenant, a.tenant || a.list_id AS acc_id, a.acc_num, a.short_name AS acc_name,
    a.full_name, a.acc_num || ' ' || a.short_name AS display_name, a.classification, a.account_type,
    a.account_sub_type AS detail_type, a.is_sub, a.active, a.currency_ref AS currency_id,
    a.tenant || a.parent_ref AS parent_acc_id, c.accounting_type, c.profit_type, c.category, c.subcategory,
    a.create_date, a.last_update_date
FROM chart a LEFT JOIN account_classes c ON c.acc_num = a.acc_num
