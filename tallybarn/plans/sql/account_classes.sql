-- The four reporting levels of each account number.
-- uses: tree_paths, tenants
WITH labels AS (
    SELECT p.*, t.tenant, substr(p.child_name, length(t.tenant) + 2) AS rest
    FROM tree_paths p JOIN tenants t ON starts_with(p.child_name, t.tenant || ' ')
    WHERE regexp_matches(rest, '^[0-9]{6} ')
)
SELECT tenant || left(rest, 6) AS acc_num, row_no, tenant, substr(rest, 8) AS acc_name,
    path[1] AS accounting_type, path[2] AS profit_type, path[3] AS category,
    CASE WHEN path_rows[4] NOT IN (SELECT row_no FROM labels) AND NOT contains(path[4], tenant)
        THEN path[4] END AS subcategory
FROM labels
WHERE len(path) >= 4 AND NOT contains(array_to_string(path, '/'), 'DNU')
QUALIFY row_number() OVER (PARTITION BY acc_num ORDER BY row_no DESC) = 1
