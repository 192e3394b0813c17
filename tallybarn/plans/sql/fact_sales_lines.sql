-- The lines of invoices, sales receipts and credit memos.
-- uses: real_lines, newest_items
SELECT doc_seq, line_pos, tenant, entity, line_key, txn_id, doc_number, txn_date, currency_ref,
    tenant || department_ref AS farm_id, tenant || customer_ref AS customer_id,
    tenant || class_ref AS class_id, tenant || l.sales_item.class_ref AS line_class_id,
    tenant || l.sales_item.item_ref AS item_id,
    (SELECT i.income_acc_id FROM newest_items i
     WHERE i.tenant = s.tenant AND i.item_id = s.tenant || s.l.sales_item.item_ref
       AND s.entity <> 'CreditMemo') AS acc_id,
    l.description, l.sales_item.qty, l.sales_item.unit_price, l.amount, total_amt, balance,
    customer_memo, private_note, create_date, last_update_date
FROM real_lines s WHERE entity IN ('Invoice', 'SalesReceipt', 'CreditMemo')
