-- The open items of the payables and receivables reports.
-- uses: report_cells
WITH items AS (
    SELECT c.*, list_transform(v, lambda x: coalesce(x, '0')) AS n,
        list_transform(v, lambda x: TRY_CAST(regexp_extract(x, '^\d{4}-\d\d-\d\d$') AS DATE)) AS d
    FROM report_cells c JOIN (
        SELECT file_id, json_array_length(CASE WHEN json_valid(body) THEN body END, '$.Rows.Row') AS top_nodes
        FROM report_files WHERE report IN ('AP', 'AR')
    ) USING (file_id)
    WHERE len(place) = 2 AND place[1] < top_nodes
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place)::INT AS item_no, report, report_date,
    tenant, country, header_value AS age_bucket, d[1] AS txn_date, v[2] AS txn_type, id[2] AS txn_id,
    tenant || '-' || v[3] AS doc_number, v[4] AS party_name, id[4] AS party_id,
    v[5] AS location_name, id[5] AS farm_id, d[6] AS due_date, TRY_CAST(n[7] AS INT) AS past_due,
    TRY_CAST(n[8] AS DECIMAL(18, 2)) AS amount, TRY_CAST(n[9] AS DECIMAL(18, 2)) AS open_balance,
    (amount::DECIMAL(24, 2) * CASE country WHEN 'USA' THEN 1.3567 ELSE 1 END)::DECIMAL(24, 8) AS amount_cad,
    1.3567::DECIMAL(12, 6) AS fx_rate
FROM items
