-- The fields that customer and vendor records share.
-- uses: listed_records
SELECT *,
    tenant || nullif(r ->> 'Id', '') AS party_id,
    TRY_CAST(r ->> 'Active' AS BOOLEAN) AS active,
    TRY_CAST(r ->> 'Balance' AS DECIMAL(18, 2)) AS balance,
    nullif(r ->> '$.CurrencyRef.value', '') AS currency_id,
    nullif(r ->> '$.BillAddr.Id', '') AS address_id,
    nullif(r ->> '$.BillAddr.Line1', '') AS address_line,
    nullif(r ->> '$.BillAddr.City', '') AS city,
    nullif(r ->> '$.BillAddr.CountrySubDivisionCode', '') AS province,
    nullif(r ->> '$.BillAddr.PostalCode', '') AS postal_code,
    nullif(r ->> '$.PrimaryEmailAddr.Address', '') AS email,
    nullif(r ->> '$.PrimaryPhone.FreeFormNumber', '') AS phone
FROM listed_records WHERE entity IN ('Customer', 'Vendor')
