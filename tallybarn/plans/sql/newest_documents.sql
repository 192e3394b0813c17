-- Each document's newest copy.
SELECT *, TRY_CAST(meta_data.last_updated_time AS TIMESTAMPTZ) AS updated_at
FROM txn_documents
QUALIFY row_number() OVER (
    PARTITION BY tenant, entity, doc_id ORDER BY updated_at DESC NULLS LAST, doc_seq DESC) = 1
