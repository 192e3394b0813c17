-- The current documents once all copies have arrived.
-- uses: newest_documents, line_totals
SELECT tenant, entity, doc_id, doc_seq, updated_at, txn_date, total_amt, line_count, line_total
FROM newest_documents JOIN line_totals USING (doc_seq)
