-- The bank postings that no document explains, by type.
-- uses: bank_activity
SELECT txn_type, count(*) AS postings, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM bank_activity WHERE txn_type <> 'Transfer' AND activity_acc_id IS NULL GROUP BY txn_type
