-- Every vendor record of every pull.
-- uses: party_records
SELECT page_id, record_pos, tenant, pulled_on, party_id AS vendor_id,
    nullif(r ->> 'DisplayName', '') AS vendor_name, active,
    TRY_CAST(r ->> 'Vendor1099' AS BOOLEAN) AS is_1099, balance, currency_id,
    address_id, address_line, city, province, postal_code, email, phone, create_date, last_update_date
FROM party_records WHERE entity = 'Vendor'
