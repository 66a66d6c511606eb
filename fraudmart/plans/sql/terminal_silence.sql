-- Seconds from each terminal's last transaction to the default run time.
SELECT terminal, max(transaction_date) AS last_ts, run_ts, date_sub('second', last_ts, run_ts) AS silent_seconds
FROM (SELECT *, TIMESTAMP '2021-03-03 23:59:59' AS run_ts FROM card_transactions)
WHERE terminal IS NOT NULL AND transaction_date <= run_ts
GROUP BY terminal, run_ts
