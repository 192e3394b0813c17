-- The curated ledger with the cattle business that each posting's class names.
-- uses: gold_ledger
SELECT *,
    CASE WHEN regexp_matches(lower(class_name), '(^|[^\pL\pN_])feedlot([^\pL\pN_]|$)') THEN 'feedlot'
        WHEN regexp_matches(lower(class_name), '(^|[^\pL\pN_])cow/calf([^\pL\pN_]|$)') THEN 'cowcalf'
    END AS business
FROM gold_ledger
