-- The real lines (l) of every landed copy, with their header and keys.
SELECT * REPLACE (
        CASE WHEN doc_number NOT IN ('', 'None', 'nan') THEN tenant || '-' || doc_number END AS doc_number),
    tenant || doc_id AS txn_id,
    left(entity, 1) || '-' || tenant || doc_id || '-' || l.id AS line_key,
    timezone('UTC', TRY_CAST(meta_data.create_time AS TIMESTAMPTZ))::DATE AS create_date,
    timezone('UTC', TRY_CAST(meta_data.last_updated_time AS TIMESTAMPTZ))::DATE AS last_update_date
FROM (
    SELECT * EXCLUDE (doc_lines), generate_subscripts(doc_lines, 1)::INT AS line_pos, unnest(doc_lines) AS l
    FROM txn_documents
)
WHERE l.id IS NOT NULL AND coalesce(l.detail_type, '') NOT IN ('DescriptionOnly', 'SubTotalLineDetail')
