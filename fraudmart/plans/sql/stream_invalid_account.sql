-- Transactions made after their account expired.
-- uses: priced, holders
SELECT transaction_id, card_num, transaction_date AS event_ts, account, account_valid_to AS valid_to, phone
FROM priced JOIN holders USING (card_num) WHERE event_dt > account_valid_to
