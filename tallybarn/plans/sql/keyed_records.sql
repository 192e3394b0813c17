-- The records with an id, as JSON, of the pages that are id-keyed objects.
WITH objects AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.*') AS members
    FROM entity_pages WHERE entity IN ('users', 'jobcodes', 'groups')
), exploded AS (
    SELECT page_id, generate_subscripts(members, 1) AS record_pos, tenant,
        regexp_replace(tenant, '[^A-Z]', '', 'g') AS tenant_short, entity, pulled_on, unnest(members) AS r
    FROM objects
)
SELECT *, r ->> 'id' AS id FROM exploded WHERE (r ->> 'id') IS NOT NULL
