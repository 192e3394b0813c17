-- Every item record of every pull.
-- uses: listed_records
SELECT page_id, record_pos, tenant, pulled_on,
    tenant || nullif(r ->> 'Id', '') AS item_id,
    nullif(r ->> 'Name', '') AS item_name,
    nullif(r ->> 'Description', '') AS description,
    nullif(r ->> 'FullyQualifiedName', '') AS full_name,
    TRY_CAST(r ->> 'Active' AS BOOLEAN) AS active,
    TRY_CAST(r ->> 'Taxable' AS BOOLEAN) AS taxable,
    nullif(r ->> 'Type', '') AS item_type,
    tenant || nullif(r ->> '$.IncomeAccountRef.value', '') AS income_acc_id,
    tenant || nullif(r ->> '$.ExpenseAccountRef.value', '') AS expense_acc_id,
    TRY_CAST(r ->> 'SubItem' AS BOOLEAN) AS is_sub,
    tenant || nullif(r ->> '$.ParentRef.value', '') AS parent_id,
    TRY_CAST(r ->> 'Level' AS INT) AS item_level,
    create_date, last_update_date
FROM listed_records WHERE entity = 'Item'
