-- Distinct transactions made on or after a listing of their holder's passport.
-- uses: priced, holders
SELECT DISTINCT transaction_id, card_num, transaction_date AS event_ts, passport
FROM priced JOIN holders USING (card_num) JOIN passport_blacklist ON passport_num = passport AND date_bl <= event_dt
