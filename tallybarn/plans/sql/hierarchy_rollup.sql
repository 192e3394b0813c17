-- Yearly totals at every node of the account hierarchy.
-- uses: gold_ledger, dim_account, account_classes, tree_paths
WITH spread AS (
    SELECT fiscal_year, amount_cad, c.row_no AS own_row_no, unnest(path_rows) AS row_no
    FROM gold_ledger
    JOIN dim_account a USING (acc_id)
    JOIN account_classes c ON c.acc_num = a.acc_num
    JOIN tree_paths p ON p.row_no = c.row_no
)
SELECT fiscal_year, row_no, child_name AS node_name, parent_row_no, len(path)::INT AS depth,
    count(*) AS postings,
    coalesce(sum(amount_cad) FILTER (row_no = own_row_no), 0)::DECIMAL(28, 8) AS own_amount,
    sum(amount_cad)::DECIMAL(28, 8) AS total_amount
FROM spread JOIN tree_paths USING (row_no) GROUP BY ALL
