-- Count and sums of the real lines of every landed copy.
-- uses: real_lines
SELECT d.doc_seq, count(l.id)::INT AS line_count,
    coalesce(sum(l.amount), 0)::DECIMAL(28, 2) AS line_total,
    coalesce(sum(l.amount) FILTER (l.journal.posting_type = 'Debit'), 0)::DECIMAL(28, 2) AS debits,
    coalesce(sum(l.amount) FILTER (l.journal.posting_type = 'Credit'), 0)::DECIMAL(28, 2) AS credits
FROM txn_documents d LEFT JOIN real_lines USING (doc_seq)
GROUP BY d.doc_seq
