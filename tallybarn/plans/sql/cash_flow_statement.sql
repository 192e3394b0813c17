-- Cash flows per tenant and month.
-- uses: general_postings, month_ends
WITH placed AS (
    SELECT tenant, date_trunc('month', month_end)::DATE AS month_start, amount,
        CASE WHEN account_type = 'Bank' THEN 'cash' WHEN classification IN ('Revenue', 'Expense') THEN 'income'
            WHEN account_type = 'Fixed Asset' THEN 'investing'
            WHEN account_type = 'Long Term Liability' OR classification = 'Equity' THEN 'financing'
            WHEN classification IN ('Asset', 'Liability') THEN 'working' END AS flow,
        CASE WHEN txn_date < month_start THEN 0
            WHEN flow <> 'cash' AND classification IN ('Asset', 'Expense') THEN -amount ELSE amount END AS moved
    FROM general_postings JOIN month_ends ON txn_date <= month_end
)
SELECT tenant, month_start,
    sum(if(flow = 'income', moved, 0))::DECIMAL(28, 2) AS net_income,
    sum(if(flow = 'working', moved, 0))::DECIMAL(28, 2) AS working_capital,
    sum(if(flow = 'investing', moved, 0))::DECIMAL(28, 2) AS investing,
    sum(if(flow = 'financing', moved, 0))::DECIMAL(28, 2) AS financing,
    sum(CASE WHEN flow = 'cash' THEN moved WHEN flow IS NULL THEN 0 ELSE -moved END)::DECIMAL(28, 2) AS unexplained,
    sum(if(flow = 'cash', moved, 0))::DECIMAL(28, 2) AS cash_change,
    sum(if(flow = 'cash', amount, 0))::DECIMAL(28, 2) AS closing_cash
FROM placed GROUP BY ALL
