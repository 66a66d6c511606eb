-- The three results before each transaction.
-- uses: sequenced
SELECT transaction_id, card_num, transaction_date, result_1, result_2, result_3, time_3 AS first_ts FROM sequenced
