-- Each transaction beside its predecessors on the card.
-- uses: sequenced
SELECT card_num, seq_no, transaction_id, transaction_date AS event_ts, city, previous_city,
       date_sub('second', time_1, transaction_date) AS gap_seconds, result_1, result_2, result_3,
       date_sub('second', time_3, transaction_date) AS span_seconds
FROM sequenced
