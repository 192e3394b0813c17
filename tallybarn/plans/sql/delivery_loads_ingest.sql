-- The lines of every grain-load export, typed.
WITH files AS (
    SELECT file_name, min(landed_at) AS first_landed, regexp_split_to_array(any_value(body), '\r?\n') AS lines
    FROM load_exports GROUP BY file_name
), numbered AS (
    SELECT file_name, first_landed, header, generate_subscripts(loads, 1)::INT AS line_no, unnest(loads) AS line
    FROM (
        SELECT *, string_split(lines[1], ',') AS header, list_filter(lines[2:], lambda x: x <> '') AS loads
        FROM files
    )
), split AS (
    SELECT * EXCLUDE (header), list_transform(header, lambda x: trim(ltrim(x, ' '), '"')) AS h,
        list_transform(
            regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"|[^,]*)', 1),
            lambda x: nullif(ltrim(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), ' '), '')) AS c
    FROM numbered
)
SELECT file_name, line_no,
    TRY_CAST(c[list_position(h, 'load_id')] AS BIGINT) AS load_id,
    try_strptime(upper(c[list_position(h, 'date')]), '%m/%d/%Y %I:%M %p') AS load_time,
    TRY_CAST(c[list_position(h, 'crop_year')] AS BIGINT) AS crop_year,
    c[list_position(h, 'entity_share')] AS entity_share,
    c[list_position(h, 'crop')] AS crop,
    c[list_position(h, 'field')] AS field_name,
    c[list_position(h, 'destination')] AS destination,
    TRY_CAST(c[list_position(h, 'amount')] AS DECIMAL(18, 2)) AS amount,
    c[list_position(h, 'unit')] AS unit,
    TRY_CAST(c[list_position(h, 'moisture')] AS DECIMAL(18, 2)) AS moisture,
    c[list_position(h, 'notes')] AS notes,
    date_trunc('month', timezone('UTC', first_landed))::DATE AS snapshot_month
FROM split
