-- Every customer record of every pull.
-- uses: party_records
SELECT page_id, record_pos, tenant, pulled_on, party_id AS customer_id,
    nullif(r ->> 'FullyQualifiedName', '') AS customer_name, active, balance, currency_id,
    tenant || nullif(r ->> '$.SalesTermRef.value', '') AS term_id,
    address_id, address_line, city, province, postal_code, email, phone,
    nullif(r ->> '$.Mobile.FreeFormNumber', '') AS mobile_phone, create_date, last_update_date
FROM party_records WHERE entity = 'Customer'
