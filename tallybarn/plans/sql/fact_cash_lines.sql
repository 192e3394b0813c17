-- The lines of purchases and deposits.
-- uses: real_lines
WITH cash AS (
    SELECT *, l.account_expense.account_ref AS account, tenant || party_ref AS party, lower(party_type) AS kind
    FROM real_lines WHERE entity = 'Purchase'
    UNION ALL
    SELECT *, l.deposit.account_ref, tenant || l.deposit.party_ref, lower(l.deposit.party_type)
    FROM real_lines WHERE entity = 'Deposit'
)
SELECT doc_seq, line_pos, tenant, entity, line_key, txn_id, doc_number, txn_date, currency_ref,
    tenant || department_ref AS farm_id, tenant || bank_account_ref AS bank_acc_id,
    tenant || account AS acc_id, tenant || l.account_expense.class_ref AS class_id,
    tenant || l.deposit.payment_method_ref AS payment_id,
    CASE kind WHEN 'vendor' THEN party END AS vendor_id,
    CASE kind WHEN 'customer' THEN party END AS customer_id,
    CASE kind WHEN 'employee' THEN party END AS employee_id,
    payment_type, credit, l.description, l.amount, total_amt, private_note, create_date, last_update_date
FROM cash
