-- Every node of the account hierarchy that reaches the root, with the names and rows down to it.
WITH RECURSIVE nodes AS (
    SELECT *,
        (SELECT max(p.row_no) FROM account_tree p
         WHERE p.child_name = n.parent_name AND p.row_no < n.row_no AND n.parent_name <> 'Account'
        ) AS parent_row_no
    FROM account_tree n WHERE child_name IS NOT NULL
), walk AS (
    SELECT row_no, child_name, parent_row_no, [child_name] AS path, [row_no] AS path_rows
    FROM nodes WHERE parent_name = 'Account'
    UNION ALL
    SELECT n.row_no, n.child_name, n.parent_row_no, w.path || [n.child_name], w.path_rows || [n.row_no]
    FROM walk w JOIN nodes n ON n.parent_row_no = w.row_no
)
SELECT * FROM walk
