-- Transactions after a burst of rejections, with the time of the first.
-- uses: after_bursts
SELECT transaction_id, card_num, transaction_date AS event_ts, time_3 AS first_reject_ts FROM after_bursts
