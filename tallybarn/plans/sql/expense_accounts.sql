-- The accounts whose growth lowers profit.
SELECT tenant || list_id AS acc_id
FROM setup_lists
WHERE entity = 'Account' AND account_type IN ('Expense', 'Cost of Goods Sold', 'Other Expense')
