-- The debit and credit lines of journal entries.
-- uses: real_lines
SELECT doc_seq, line_pos, tenant, entity, line_key, txn_id, doc_number, txn_date, currency_ref,
    tenant || l.journal.department_ref AS farm_id, l.journal.posting_type,
    tenant || l.journal.account_ref AS acc_id, tenant || l.journal.class_ref AS class_id,
    CASE lower(l.journal.party_type) WHEN 'vendor' THEN tenant || l.journal.party_ref END AS vendor_id,
    CASE lower(l.journal.party_type) WHEN 'customer' THEN tenant || l.journal.party_ref END AS customer_id,
    CASE lower(l.journal.party_type) WHEN 'employee' THEN tenant || l.journal.party_ref END AS employee_id,
    adjustment, l.description, l.amount, private_note, create_date, last_update_date
FROM real_lines WHERE entity = 'JournalEntry'
