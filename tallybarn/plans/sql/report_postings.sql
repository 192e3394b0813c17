-- The sound postings of both ledgers' reports, with the columns that they share.
-- uses: report_cells, expense_accounts
WITH typed AS (
    SELECT *, CASE report WHEN 'PL' THEN 9 ELSE 8 END AS amount_at,
        CASE WHEN regexp_full_match(v[1], '\d{4}-\d\d-\d\d') THEN TRY_CAST(v[1] AS DATE) END AS txn_date,
        tenant || header_id AS acc_id, tenant || nullif(left(header_value, 6), '') AS acc_num,
        nullif(substr(header_value, 7), '') AS acc_name,
        TRY_CAST(v[amount_at] AS DECIMAL(18, 2)) AS amount,
        TRY_CAST(v[amount_at + 1] AS DECIMAL(18, 2)) AS balance
    FROM report_cells WHERE report IN ('PL', 'GL')
), signed AS (
    SELECT *, 1.3567::DECIMAL(12, 6) AS fx_rate,
        coalesce(CASE WHEN acc_id IN (FROM expense_accounts) THEN -amount ELSE amount END, 0) AS amount_adj
    FROM typed WHERE txn_date IS NOT NULL AND (amount IS NOT NULL OR v[amount_at] IS NULL)
)
SELECT *,
    (amount_adj::DECIMAL(24, 2) * CASE country WHEN 'USA' THEN fx_rate ELSE 1 END)::DECIMAL(24, 8) AS amount_cad
FROM signed
