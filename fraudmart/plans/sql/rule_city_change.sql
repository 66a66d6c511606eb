-- Quick changes of city, with the card's holder.
-- uses: quick_moves, holders
SELECT transaction_id, card_num, transaction_date AS event_ts, event_dt, passport, coalesce(fio, '') AS fio, phone,
       'suspicious location' AS event_type, DATE '2021-03-03' AS report_dt
FROM quick_moves LEFT JOIN holders USING (card_num)
