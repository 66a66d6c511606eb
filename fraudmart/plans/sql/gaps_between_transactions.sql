-- Seconds since the card's previous transaction.
-- uses: sequenced
SELECT transaction_id, card_num, transaction_date, time_1 AS previous_ts,
       date_sub('second', time_1, transaction_date) AS gap_seconds
FROM sequenced
