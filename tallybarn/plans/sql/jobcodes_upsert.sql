-- Every job code, from its newest record.
-- uses: keyed_records
SELECT tenant, tenant_short || id AS jobcode_id, tenant_short, r ->> 'name' AS job_name,
    r ->> 'type' AS job_type, TRY_CAST(r ->> 'active' AS BOOLEAN) AS active
FROM keyed_records WHERE entity = 'jobcodes'
QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY pulled_on DESC, page_id DESC, record_pos DESC) = 1
