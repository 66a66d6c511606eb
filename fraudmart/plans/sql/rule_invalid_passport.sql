-- Transactions made while the holder's passport was expired or blacklisted.
-- uses: priced, holders
SELECT transaction_id, card_num, transaction_date AS event_ts, event_dt, passport, fio, phone,
       'invalid passport' AS event_type, DATE '2021-03-03' AS report_dt
FROM priced JOIN holders USING (card_num)
WHERE event_dt > passport_valid_to
   OR EXISTS (SELECT 1 FROM passport_blacklist WHERE passport_num = passport AND date_bl <= event_dt)
