-- One row per person and instant for clients whose passport is expired at the cutoff or blacklisted.
-- uses: holders
SELECT transaction_date::DATE AS event_dt, passport, fio, phone,
       'invalid passport' AS event_type, DATE '2021-03-03' AS report_dt
FROM card_transactions JOIN holders USING (card_num)
WHERE passport_valid_to IS NOT NULL
  AND (passport_valid_to < DATE '2021-03-03' OR passport IN (SELECT passport_num FROM passport_blacklist))
GROUP BY transaction_date, passport, fio, phone
