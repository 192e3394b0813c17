-- Balances per tenant, month end and line.
-- uses: general_postings, month_ends
WITH placed AS (
    SELECT *, coalesce(accounting_type = 'Balance Sheet', false) AS listed,
        classification IN ('Revenue', 'Expense') AS earned,
        classification IN ('Asset', 'Liability', 'Equity') AS classified,
        CASE WHEN listed THEN profit_type WHEN classified THEN classification WHEN earned THEN 'Equity'
            ELSE 'Unplaced' END AS section,
        CASE WHEN listed THEN category WHEN classified THEN 'Unclassified'
            WHEN earned AND year(txn_date + INTERVAL 2 MONTH) = year(month_end + INTERVAL 2 MONTH)
                THEN 'Current year earnings'
            WHEN earned THEN 'Prior years earnings' ELSE 'Unplaced' END AS line_name,
        if(NOT listed AND classification = 'Expense', -amount, amount) AS signed
    FROM general_postings JOIN month_ends ON txn_date <= month_end
), lines AS (
    SELECT tenant, month_end, section, line_name, sum(signed)::DECIMAL(28, 2) AS balance,
        sum(signed::DECIMAL(24, 2) * if(country = 'USA', 1.3567, 1.0))::DECIMAL(28, 8) AS balance_cad
    FROM placed GROUP BY ALL
)
SELECT *,
    (sum(CASE WHEN section = 'Asset' THEN balance WHEN section IN ('Liability', 'Equity') THEN -balance ELSE 0 END)
        OVER (PARTITION BY tenant, month_end))::DECIMAL(28, 2) AS imbalance
FROM lines
