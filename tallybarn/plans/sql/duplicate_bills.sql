-- Bills that closely follow an equal one.
-- uses: newest_documents
WITH bills AS (
    SELECT *, upper(regexp_replace(doc_number, '[^A-Za-z0-9]', '', 'g')) AS number_key
    FROM newest_documents WHERE entity = 'Bill' AND vendor_ref IS NOT NULL AND total_amt IS NOT NULL
)
SELECT tenant, doc_id, lag(doc_id) OVER alike AS earlier_doc_id, vendor_ref, number_key, txn_date, total_amt,
    (txn_date - lag(txn_date) OVER alike)::INT AS days_apart
FROM bills WHERE number_key NOT IN ('', 'NONE', 'NAN')
WINDOW alike AS (PARTITION BY tenant, vendor_ref, number_key, total_amt ORDER BY txn_date, doc_seq)
QUALIFY days_apart <= 30
