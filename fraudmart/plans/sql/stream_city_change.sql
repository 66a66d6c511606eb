-- Quick changes of city, with the previous transaction's time and city.
-- uses: quick_moves
SELECT transaction_id, card_num, transaction_date AS event_ts, city, time_1 AS previous_ts, previous_city
FROM quick_moves
