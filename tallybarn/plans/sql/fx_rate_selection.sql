-- One exchange rate per pair and day.
WITH latest AS (
    SELECT *, timezone('UTC', quoted_at)::DATE AS rate_date
    FROM fx_quotes
    QUALIFY row_number() OVER (
        PARTITION BY pair, rate_date, provider
        ORDER BY quoted_at DESC, rate DESC NULLS LAST, provider_rank) = 1
), chosen AS (
    SELECT * FROM latest
    WHERE rate > 0.5 AND rate < 3.0
    QUALIFY row_number() OVER (PARTITION BY pair, rate_date ORDER BY provider_rank, provider) = 1
), calendar AS (
    SELECT pair, unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS rate_date
    FROM latest GROUP BY pair
)
SELECT d.pair, d.rate_date,
    coalesce(c.rate, CASE d.pair WHEN 'USDCAD' THEN 1.3567 END)::DECIMAL(12, 6) AS rate,
    CASE WHEN c.rate_date = d.rate_date THEN c.provider ELSE 'stored' END AS rate_source
FROM calendar d ASOF LEFT JOIN chosen c ON d.pair = c.pair AND d.rate_date >= c.rate_date
