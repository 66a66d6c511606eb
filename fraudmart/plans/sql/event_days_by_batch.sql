-- Rows per batch and event day.
SELECT batch_date, transaction_date::DATE AS event_dt, count(*) AS n_rows FROM card_transactions GROUP BY ALL
