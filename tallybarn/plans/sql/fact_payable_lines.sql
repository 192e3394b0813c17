-- The lines of bills and vendor credits.
-- uses: real_lines, newest_items
SELECT doc_seq, line_pos, tenant, entity, line_key, txn_id, doc_number, txn_date, currency_ref,
    tenant || department_ref AS farm_id, tenant || vendor_ref AS vendor_id,
    tenant || sales_term_ref AS term_id, tenant || ap_account_ref AS ap_acc_id, due_date,
    CASE WHEN entity = 'Bill' AND l.item_expense.item_ref IS NOT NULL
        THEN (SELECT i.expense_acc_id FROM newest_items i
              WHERE i.tenant = p.tenant AND i.item_id = p.tenant || p.l.item_expense.item_ref)
        ELSE tenant || l.account_expense.account_ref END AS acc_id,
    tenant || l.account_expense.class_ref AS class_id,
    tenant || l.account_expense.customer_ref AS customer_id,
    tenant || l.item_expense.item_ref AS item_id,
    l.description, l.item_expense.qty, l.item_expense.unit_price, l.amount, total_amt, balance,
    private_note, create_date, last_update_date
FROM real_lines p WHERE entity IN ('Bill', 'VendorCredit')
