-- Rows and converted totals of every accounting table, per tenant, at the rate chosen from the quotes.
-- uses: fx_rate_selection, dim_account, dim_class_farm_term, dim_item, dim_customer, dim_vendor
-- uses: fact_sales_lines, fact_payable_lines, fact_cash_lines, fact_journal_lines, linked_transactions
-- uses: silver_profit_loss, silver_general_ledger, aging_snapshots
WITH spot AS (
    SELECT coalesce(arg_max(rate, rate_date), 1.3567)::DECIMAL(12, 6) AS rate
    FROM fx_rate_selection WHERE pair = 'USDCAD' AND rate_date <= DATE '2026-03-10'
), written (table_name, tenant, country, amount) AS (
    SELECT 'silver_profit_loss', tenant, country, amount_adj::DECIMAL(24, 2) FROM silver_profit_loss
    UNION ALL SELECT 'silver_general_ledger', tenant, country, amount_adj FROM silver_general_ledger
    UNION ALL SELECT 'aging_snapshots', tenant, country, amount FROM aging_snapshots
    UNION ALL SELECT 'dim_account', tenant, NULL, NULL FROM dim_account
    UNION ALL SELECT 'dim_class_farm_term', tenant, NULL, NULL FROM dim_class_farm_term
    UNION ALL SELECT 'dim_item', tenant, NULL, NULL FROM dim_item
    UNION ALL SELECT 'dim_customer', tenant, NULL, NULL FROM dim_customer
    UNION ALL SELECT 'dim_vendor', tenant, NULL, NULL FROM dim_vendor
    UNION ALL SELECT 'fact_sales_lines', tenant, NULL, NULL FROM fact_sales_lines
    UNION ALL SELECT 'fact_payable_lines', tenant, NULL, NULL FROM fact_payable_lines
    UNION ALL SELECT 'fact_cash_lines', tenant, NULL, NULL FROM fact_cash_lines
    UNION ALL SELECT 'fact_journal_lines', tenant, NULL, NULL FROM fact_journal_lines
    UNION ALL SELECT 'linked_transactions', tenant, NULL, NULL FROM linked_transactions
)
SELECT table_name, tenant, count(*) AS row_count,
    sum(amount * CASE country WHEN 'USA' THEN (FROM spot) ELSE 1 END)::DECIMAL(28, 8) AS amount_cad,
    (FROM spot) AS fx_rate
FROM written GROUP BY table_name, tenant
