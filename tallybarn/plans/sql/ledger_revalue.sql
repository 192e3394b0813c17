-- The stored ledgers, signed and restated at the spot rate.
-- uses: expense_accounts
WITH signed AS (
    SELECT *,
        coalesce(CASE WHEN acc_id IN (FROM expense_accounts) THEN -amount ELSE amount END, 0) AS amount_adj,
        CASE country WHEN 'USA' THEN 1.3567 ELSE 1 END AS new_rate,
        CASE country WHEN 'USA' THEN fx_rate ELSE 1 END AS old_rate
    FROM ledger_postings
)
SELECT row_id, ledger, tenant, country, txn_date, acc_id, amount, amount_adj,
    (amount_adj::DECIMAL(24, 2) * new_rate)::DECIMAL(24, 8) AS amount_cad,
    1.3567::DECIMAL(12, 6) AS fx_rate,
    (amount_adj::DECIMAL(24, 2) * (new_rate - old_rate))::DECIMAL(24, 8) AS fx_change
FROM signed
