-- The postings that each rule of the ledger is applied to.
-- uses: ledger_places, override_steps, gold_ledger, rules
WITH asked AS (
    SELECT row_id, s.fiscal_year, txn_date, unnest([p.tenant, p.tenant, p.tenant, p.tenant, g.tenant]) AS tenant,
        unnest(['forced_location', 'ledger_location', 'known_location', 'pillar', 'reroute_id']) AS rule_set,
        unnest([p.tenant, coalesce(location_raw, 'Missing'), renamed,
                regexp_replace(renamed, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), acc_id]) AS matched
    FROM ledger_postings p
    JOIN (SELECT row_id, tenant FROM gold_ledger) g USING (row_id)
    JOIN ledger_places s ON s.tenant = p.tenant AND fiscal_year = year(txn_date + INTERVAL 2 MONTH)
        AND stored_name IS NOT DISTINCT FROM location_name
    WHERE ledger = 'PL'
), decided AS (
    SELECT txn_date, min(rule_no) AS rule_no
    FROM asked a JOIN rules r USING (rule_set)
    WHERE (fits_all OR matched = exact OR lower(matched) LIKE pattern ESCAPE '!')
        AND (r.tenant IS NULL OR r.tenant = a.tenant) AND (from_year IS NULL OR from_year <= fiscal_year)
    GROUP BY row_id, txn_date, rule_set
    UNION ALL
    SELECT txn_date, applied
    FROM ledger_postings p
    JOIN override_steps ON stored_tenant = p.tenant AND fiscal_year = year(txn_date + INTERVAL 2 MONTH)
        AND stored_name IS NOT DISTINCT FROM location_name
    WHERE ledger = 'PL'
)
SELECT rule_no, rule_set, match_text, outcome, count(txn_date) AS postings, max(txn_date) AS last_used
FROM business_rules LEFT JOIN decided USING (rule_no)
WHERE rule_set IN ('forced_location', 'ledger_location', 'known_location', 'pillar', 'ledger_override', 'reroute_id')
GROUP BY ALL
