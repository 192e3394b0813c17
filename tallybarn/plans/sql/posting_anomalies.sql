-- Postings far above their account's median size. Sizes get four places so that medians stay exact.
WITH sized AS (
    SELECT *, abs(amount)::DECIMAL(24, 4) AS size, median(size) OVER (PARTITION BY acc_id) AS middle
    FROM ledger_postings WHERE ledger = 'PL' AND amount <> 0
    QUALIFY count(*) OVER (PARTITION BY acc_id) >= 20
), measured AS (
    SELECT *, median(abs(size - middle)) OVER (PARTITION BY acc_id) AS usual FROM sized
)
SELECT row_id, acc_id, txn_date, amount, middle::DOUBLE AS median_size, usual::DOUBLE AS spread,
    (size - middle)::DOUBLE / usual AS score
FROM measured WHERE usual > 0 AND size > middle + 10 * usual
