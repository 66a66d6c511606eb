-- One row per person and instant for accounts that are expired at the cutoff.
-- uses: holders
SELECT transaction_date::DATE AS event_dt, passport, fio, phone,
       'invalid account' AS event_type, DATE '2021-03-03' AS report_dt
FROM card_transactions JOIN holders USING (card_num)
WHERE account_valid_to < DATE '2021-03-03'
GROUP BY transaction_date, passport, fio, phone
