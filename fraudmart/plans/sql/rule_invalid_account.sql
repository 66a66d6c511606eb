-- Transactions made after their account expired.
-- uses: priced, holders
SELECT transaction_id, card_num, transaction_date AS event_ts, event_dt, passport, fio, phone,
       'invalid account' AS event_type, DATE '2021-03-03' AS report_dt
FROM priced JOIN holders USING (card_num)
WHERE event_dt > account_valid_to
