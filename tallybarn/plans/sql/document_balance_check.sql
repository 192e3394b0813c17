-- The landed copies that have no lines or do not add up.
-- uses: line_totals
WITH summed AS (
    SELECT doc_seq, tenant, entity, doc_id, line_count, 'unbalanced' AS mismatch, debits AS expected, credits AS found
    FROM txn_documents JOIN line_totals USING (doc_seq) WHERE entity = 'JournalEntry'
    UNION ALL
    SELECT doc_seq, tenant, entity, doc_id, line_count, 'total_differs', total_amt, line_total
    FROM txn_documents JOIN line_totals USING (doc_seq) WHERE entity <> 'JournalEntry'
)
SELECT doc_seq, tenant, entity, doc_id, if(line_count = 0, 'no_lines', mismatch) AS finding, expected, found
FROM summed WHERE line_count = 0 OR abs(expected - found) > 0.01
