-- Rows and rejections per terminal and clock hour.
SELECT terminal, date_trunc('hour', transaction_date) AS window_start, count(*) AS n_rows,
       count(*) FILTER (oper_result = 'REJECT') AS rejects, rejects / n_rows AS reject_rate
FROM card_transactions WHERE terminal IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY terminal, window_start
