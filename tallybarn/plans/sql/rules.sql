-- The rule table with its match spelled out: fits_all, exact text, or a LIKE pattern for lower-cased text.
SELECT * EXCLUDE (escaped),
    match_kind = 'any' AS fits_all,
    CASE match_kind WHEN 'equals' THEN match_text END AS exact,
    CASE match_kind WHEN 'caseless' THEN escaped WHEN 'contains' THEN '%' || escaped || '%' END AS pattern
FROM (SELECT *, regexp_replace(lower(match_text), '([!%_])', '!\1', 'g') AS escaped FROM business_rules)
