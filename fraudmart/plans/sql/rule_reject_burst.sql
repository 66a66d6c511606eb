-- Transactions after a burst of rejections, with the card's holder.
-- uses: after_bursts, holders
SELECT transaction_id, card_num, transaction_date AS event_ts, event_dt, passport, coalesce(fio, '') AS fio, phone,
       'suspicious sum' AS event_type, DATE '2021-03-03' AS report_dt
FROM after_bursts LEFT JOIN holders USING (card_num)
