-- Control totals of each batch.
-- uses: priced
SELECT batch_date, count(*) AS n_rows, count(DISTINCT t) AS distinct_rows,
       count(*) FILTER (event_dt < batch_date) AS late_rows, count(*) FILTER (event_dt > batch_date) AS early_rows,
       count(*) FILTER (event_dt IS NULL) AS undated_rows, count(*) FILTER (first_batch < batch_date) AS resent_rows,
       count(*) FILTER (amount_value IS NULL) AS bad_amounts, coalesce(sum(amount_value), 0) AS total_amount
FROM priced t
LEFT JOIN (SELECT transaction_id AS id, min(batch_date) AS first_batch FROM card_transactions GROUP BY ALL)
       ON id = transaction_id
GROUP BY batch_date
