-- What each event day holds.
SELECT transaction_date::DATE AS event_dt, count(*) AS n_rows, count(DISTINCT batch_date) AS n_batches,
       count(DISTINCT card_num) AS n_cards, min(transaction_date) AS first_ts, max(transaction_date) AS last_ts
FROM card_transactions GROUP BY ALL
