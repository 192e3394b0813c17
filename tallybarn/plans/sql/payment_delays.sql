-- How long each party's bills or invoices took until their last posted payment.
-- uses: newest_documents
WITH links AS (
    SELECT *, unnest(linked_txn) AS link FROM newest_documents WHERE entity IN ('Bill', 'Invoice')
), settled AS (
    SELECT doc_seq, d.tenant, entity, d.tenant || if(entity = 'Bill', vendor_ref, customer_ref) AS party,
        due_date, total_amt, max(p.txn_date) AS paid_on, max(p.txn_date - d.txn_date) AS waited
    FROM links d JOIN ledger_postings p ON p.txn_id = d.tenant || link.txn_id
    WHERE ledger = 'GL' AND link.txn_type IN ('Payment', 'BillPaymentCheck')
        AND p.txn_type IN ('Payment', 'BillPaymentCheck')
    GROUP BY ALL
)
SELECT tenant, entity, party AS party_id, count(*) AS documents,
    count(*) FILTER (paid_on > due_date) AS late_documents, coalesce(sum(total_amt), 0)::DECIMAL(28, 2) AS amount,
    avg(waited) AS mean_days,
    sum(waited * abs(total_amt)::DOUBLE) / nullif(sum(abs(total_amt)), 0) AS weighted_days,
    max(waited)::INT AS longest_days
FROM settled GROUP BY tenant, entity, party
