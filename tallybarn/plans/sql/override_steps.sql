-- Tenant, location and pillar after each override rule in turn, and the rule's number where it applied.
-- uses: ledger_places, rules
WITH RECURSIVE overrides AS (
    SELECT *, row_number() OVER (ORDER BY rule_no) AS step FROM rules WHERE rule_set = 'ledger_override'
), trimmed AS (
    SELECT *, regexp_replace(renamed, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS place FROM ledger_places
), states AS (
    SELECT 0::BIGINT AS step, tenant AS stored_tenant, fiscal_year, stored_name, location_raw, tenant, place,
        coalesce(
            (SELECT arg_min(r.outcome, r.rule_no) FROM rules r
             WHERE r.rule_set = 'pillar'
               AND (r.fits_all OR place = r.exact OR lower(place) LIKE r.pattern ESCAPE '!')
               AND (r.tenant IS NULL OR r.tenant = t.tenant)
               AND (r.from_year IS NULL OR r.from_year <= fiscal_year)),
            'Unclassified') AS pillar,
        NULL::BIGINT AS applied
    FROM trimmed t
    UNION ALL
    SELECT step + 1, stored_tenant, fiscal_year, stored_name, location_raw,
        if(changed = 'tenant', outcome, tenant), if(changed = 'location_name', outcome, place),
        if(changed = 'pillar', outcome, pillar), if(changed IN ('tenant', 'location_name', 'pillar'), rule_no, NULL)
    FROM (
        SELECT s.*, r.outcome, r.rule_no,
            CASE WHEN (r.fits_all OR place = r.exact OR lower(place) LIKE r.pattern ESCAPE '!')
                AND (r.tenant IS NULL OR r.tenant = s.tenant)
                AND (r.from_year IS NULL OR r.from_year <= fiscal_year) THEN r.set_field END AS changed
        FROM states s JOIN overrides r ON r.step = s.step + 1
    )
)
SELECT *, step = (SELECT count(*) FROM overrides) AS is_last FROM states
