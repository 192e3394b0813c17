-- The Data nodes of all valid reports, with their place in the tree and the headers above them.
WITH RECURSIVE walk AS (
    SELECT file_id, CASE WHEN json_valid(body) THEN body END::JSON AS node, []::BIGINT[] AS place,
        NULL::VARCHAR AS header_value, NULL::VARCHAR AS header_id
    FROM report_files
    UNION ALL
    SELECT file_id, unnest(children), place || [generate_subscripts(children, 1)],
        CASE WHEN header IS NULL THEN header_value ELSE header ->> 'value' END,
        coalesce(nullif(header ->> 'id', ''), header_id)
    FROM (
        SELECT * EXCLUDE (node), json_extract(node, '$.Rows.Row[*]') AS children,
            json_extract(node, '$.Header.ColData[0]') AS header
        FROM walk WHERE (node ->> 'type') IS DISTINCT FROM 'Data'
    )
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place)::INT AS leaf_no, place,
    header_value, header_id, json_extract(node, '$.ColData[*]') AS cells
FROM walk WHERE (node ->> 'type') = 'Data'
