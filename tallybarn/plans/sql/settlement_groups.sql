-- Bills and invoices grouped by chains of shared payments.
-- uses: newest_documents
WITH RECURSIVE docs AS (
    SELECT * FROM newest_documents WHERE entity IN ('Bill', 'Invoice')
), paid AS (
    SELECT DISTINCT doc_seq, tenant, link.txn_id AS payment
    FROM (SELECT doc_seq, tenant, unnest(linked_txn) AS link FROM docs)
    WHERE link.txn_type IN ('Payment', 'BillPaymentCheck') AND link.txn_id IS NOT NULL
), reached AS (
    SELECT doc_seq, doc_seq AS other_seq FROM docs
    UNION
    SELECT r.doc_seq, b.doc_seq
    FROM reached r
    JOIN paid a ON a.doc_seq = r.other_seq
    JOIN paid b ON b.tenant = a.tenant AND b.payment = a.payment
), members AS (
    SELECT doc_seq, min(other_seq) AS group_seq FROM reached GROUP BY doc_seq
), payments AS (
    SELECT group_seq, count(DISTINCT payment) AS group_payments
    FROM members LEFT JOIN paid USING (doc_seq) GROUP BY group_seq
)
SELECT tenant, entity, doc_id, group_seq, count(*) OVER together AS group_docs, group_payments,
    coalesce(sum(total_amt) OVER together, 0)::DECIMAL(28, 2) AS group_total
FROM docs JOIN members USING (doc_seq) JOIN payments USING (group_seq)
WINDOW together AS (PARTITION BY group_seq)
