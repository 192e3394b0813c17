-- The leaves with the values (v) and ids (id) of their cells, padded to the full layout.
-- uses: report_leaves, reporting_tenants
WITH padded AS (
    SELECT l.* EXCLUDE (cells), f.tenant, f.report, f.report_date, t.country,
        CASE WHEN f.report = 'GL' OR t.layout = 'full' THEN cells
            WHEN f.report = 'PL' AND t.layout = 'no_location_class' THEN cells[:4] || [NULL, NULL] || cells[5:]
            ELSE cells[:4] || [NULL] || cells[5:] END AS full_cells
    FROM report_leaves l JOIN report_files f USING (file_id) JOIN reporting_tenants t USING (tenant)
)
SELECT * EXCLUDE (full_cells),
    list_transform(full_cells, lambda c: nullif(json_extract_string(c, 'value'), '')) AS v,
    list_transform(full_cells, lambda c: tenant || nullif(json_extract_string(c, 'id'), '')) AS id
FROM padded
