-- The active work groups of each tenant's latest pull.
-- uses: keyed_records
WITH latest AS (
    SELECT *, json_extract_string(r, '$.manager_ids[*]') AS manager_ids
    FROM keyed_records k
    WHERE entity = 'groups' AND pulled_on = (
        SELECT max(p.pulled_on) FROM entity_pages p WHERE p.entity = 'groups' AND p.tenant = k.tenant)
    QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY page_id DESC, record_pos DESC) = 1
)
SELECT tenant, tenant_short || id AS group_id, tenant_short, r ->> 'name' AS group_name,
    CASE WHEN len(manager_ids) > 0
        THEN array_to_string(list_transform(manager_ids, lambda m: tenant_short || m), ',')
        ELSE 'NA' END AS managers
FROM latest WHERE (r ->> 'active') = 'true'
