-- Master records that a pull repeats, and the rows that they would add to a join.
-- uses: listed_records, keyed_records
WITH repeated AS (
    SELECT *, count(*) AS records FROM (
        SELECT entity, tenant, pulled_on, r ->> 'Id' AS record_id FROM listed_records WHERE entity = 'Item'
        UNION ALL
        SELECT entity, tenant, pulled_on, id FROM keyed_records WHERE entity IN ('users', 'jobcodes')
    )
    GROUP BY ALL HAVING count(*) > 1
), uses (entity, tenant, record_id) AS (
    SELECT 'Item', tenant, unnest(list_distinct([l.sales_item.item_ref, l.item_expense.item_ref]))
    FROM (SELECT tenant, unnest(doc_lines) AS l FROM txn_documents)
    UNION ALL SELECT 'users', tenant, user_id FROM timesheet_pulls
    UNION ALL SELECT 'jobcodes', tenant, jobcode_id FROM timesheet_pulls
)
SELECT entity, tenant, pulled_on, record_id, records, count(*) AS fact_rows,
    fact_rows * (records - 1) AS extra_rows
FROM repeated JOIN uses USING (entity, tenant, record_id)
GROUP BY entity, tenant, pulled_on, record_id, records
