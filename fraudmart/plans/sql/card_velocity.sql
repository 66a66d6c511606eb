-- Trailing totals of each card at each of its instants.
-- uses: priced
SELECT DISTINCT card_num, transaction_date AS event_ts, count(*) OVER last_hour AS rows_1h,
       count(*) FILTER (oper_result = 'REJECT') OVER last_hour AS rejects_1h,
       coalesce(sum(amount_value) OVER last_hour, 0) AS amount_1h,
       count(*) OVER last_day AS rows_24h, coalesce(sum(amount_value) OVER last_day, 0) AS amount_24h
FROM priced
WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL
WINDOW last_hour AS (PARTITION BY card_num ORDER BY epoch_us(transaction_date) RANGE 3599999999 PRECEDING),
       last_day AS (PARTITION BY card_num ORDER BY epoch_us(transaction_date) RANGE 86399999999 PRECEDING)
