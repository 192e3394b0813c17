-- Every time-tracking user, from their newest record.
-- uses: keyed_records
SELECT tenant, tenant_short || id AS user_id, tenant_short, tenant_short || (r ->> 'group_id') AS group_id,
    r ->> 'first_name' AS first_name, r ->> 'last_name' AS last_name,
    first_name || ' ' || last_name AS full_name, r ->> 'username' AS username,
    TRY_CAST(r ->> 'employee_number' AS BIGINT) AS employee_number,
    TRY_CAST(r ->> 'active' AS BOOLEAN) AS active,
    r ->> 'created' AS created, r ->> 'last_active' AS last_active, r ->> 'last_modified' AS last_modified
FROM keyed_records WHERE entity = 'users'
QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY pulled_on DESC, page_id DESC, record_pos DESC) = 1
