-- Unpaid remainders by age, per party and month end, paying the oldest charge first.
-- uses: general_postings, month_ends
WITH known AS (
    SELECT row_id, tenant, if(account_type = 'Accounts Payable', 'AP', 'AR') AS report, party_id, month_end, amount,
        month_end - txn_date AS age
    FROM general_postings JOIN month_ends ON txn_date <= month_end
    WHERE account_type IN ('Accounts Payable', 'Accounts Receivable')
), paid_off AS (
    SELECT *, greatest(least(amount, sum(greatest(amount, 0)) OVER (party ORDER BY age DESC, row_id)
        + sum(least(amount, 0)) OVER party), 0) AS unpaid
    FROM known
    WINDOW party AS (PARTITION BY tenant, report, party_id, month_end)
)
SELECT tenant, report, party_id, month_end, sum(amount)::DECIMAL(28, 2) AS balance,
    sum(if(age <= 30, unpaid, 0))::DECIMAL(28, 2) AS days_0_30,
    sum(if(age BETWEEN 31 AND 60, unpaid, 0))::DECIMAL(28, 2) AS days_31_60,
    sum(if(age BETWEEN 61 AND 90, unpaid, 0))::DECIMAL(28, 2) AS days_61_90,
    sum(if(age > 90, unpaid, 0))::DECIMAL(28, 2) AS days_over_90,
    (sum(amount) - sum(unpaid))::DECIMAL(28, 2) AS unapplied
FROM paid_off GROUP BY ALL HAVING sum(amount) <> 0
