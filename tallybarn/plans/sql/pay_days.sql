-- The pay period of every day that has one.
-- uses: sheet_lines
WITH periods AS (
    SELECT line_no, TRY_CAST(c[list_position(h, 'PP')] AS INT) AS pp_num,
        TRY_CAST(c[list_position(h, 'Cycle')] AS INT) AS cycle_year,
        unnest(generate_series(
            TRY_CAST(c[list_position(h, 'START')] AS DATE), TRY_CAST(c[list_position(h, 'END')] AS DATE),
            INTERVAL 1 DAY))::DATE AS pay_day
    FROM sheet_lines WHERE sheet = 'pay_periods'
)
SELECT pay_day, printf('%02d-PP%02d', cycle_year % 100, pp_num) AS pp_name, pp_num, cycle_year
FROM periods QUALIFY row_number() OVER (PARTITION BY pay_day ORDER BY line_no) = 1
