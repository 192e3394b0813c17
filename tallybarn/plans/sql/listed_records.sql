-- The records, as JSON, of the pages that are arrays.
WITH lists AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS members FROM entity_pages
), exploded AS (
    SELECT page_id, generate_subscripts(members, 1)::INT AS record_pos, tenant, entity, pulled_on,
        unnest(members) AS r
    FROM lists
)
SELECT *,
    timezone('UTC', TRY_CAST(r ->> '$.MetaData.CreateTime' AS TIMESTAMPTZ))::DATE AS create_date,
    timezone('UTC', TRY_CAST(r ->> '$.MetaData.LastUpdatedTime' AS TIMESTAMPTZ))::DATE AS last_update_date
FROM exploded
