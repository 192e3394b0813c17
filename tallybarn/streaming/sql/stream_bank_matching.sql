-- Bank postings and their purchases and deposits once everything has arrived.
-- uses: fact_cash_lines
SELECT row_id, p.txn_id, p.txn_date, p.acc_id, p.amount, c.doc_seq, c.acc_id AS activity_acc_id
FROM ledger_postings p
LEFT JOIN fact_cash_lines c
    ON c.txn_id = p.txn_id AND c.entity = if(p.txn_type = 'Deposit', 'Deposit', 'Purchase')
WHERE ledger = 'GL' AND txn_type IN ('Deposit', 'Expense', 'Cheque Expense', 'Check')
    AND p.acc_id IN (SELECT tenant || list_id FROM setup_lists WHERE entity = 'Account' AND account_type = 'Bank')
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY c.doc_seq, c.line_pos) = 1
