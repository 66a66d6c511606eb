-- Each transaction's city, and the city and time before it.
-- uses: sequenced
SELECT transaction_id, card_num, transaction_date, city, previous_city, time_1 AS previous_ts FROM sequenced
