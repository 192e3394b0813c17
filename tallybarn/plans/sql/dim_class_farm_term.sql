-- All tenants' classes, farms and payment terms.
-- uses: setup_records
SELECT record_no, CASE entity WHEN 'Department' THEN 'Farm' ELSE entity END AS dimension, tenant,
    tenant || list_id AS member_id, short_name AS member_name, full_name,
    CASE entity WHEN 'Class' THEN tenant || parent_ref END AS parent_id,
    is_sub, active, due_days, create_date, last_update_date
FROM setup_records
WHERE entity IN ('Class', 'Department', 'Term')
