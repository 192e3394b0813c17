-- Versions of customers, vendors and items.
-- uses: listed_records
WITH pulls AS (
    SELECT *, row_number() OVER in_order AS pull_no, lead(pulled_on) OVER in_order AS next_pull
    FROM (SELECT DISTINCT tenant, entity, pulled_on FROM entity_pages)
    WINDOW in_order AS (PARTITION BY tenant, entity ORDER BY pulled_on)
), seen AS (
    SELECT tenant, entity, tenant || (r ->> 'Id') AS member_id, pulled_on, pull_no, next_pull,
        if(entity = 'Item', r ->> 'Name', r ->> 'DisplayName') AS member_name,
        TRY_CAST(r ->> 'Active' AS BOOLEAN) AS active,
        tenant || (r ->> '$.IncomeAccountRef.value') AS income_acc_id
    FROM listed_records JOIN pulls USING (tenant, entity, pulled_on)
    WHERE entity IN ('Customer', 'Vendor', 'Item') AND member_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tenant, entity, member_id, pulled_on ORDER BY page_id DESC, record_pos DESC) = 1
), islands AS (
    SELECT *, pull_no - row_number() OVER (
        PARTITION BY tenant, entity, member_id, member_name, active, income_acc_id ORDER BY pull_no) AS island
    FROM seen
)
SELECT tenant, entity, member_id,
    row_number() OVER (PARTITION BY tenant, entity, member_id ORDER BY min(pulled_on))::INT AS version_no,
    min(pulled_on) AS valid_from, arg_max_null(next_pull, pulled_on) AS valid_to,
    member_name, active, income_acc_id
FROM islands GROUP BY tenant, entity, member_id, member_name, active, income_acc_id, island
