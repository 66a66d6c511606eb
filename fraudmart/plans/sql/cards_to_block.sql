-- Cards with an invalid passport or account on the default day.
-- uses: holders
SELECT card_num, account, client_id FROM holders
WHERE least(passport_valid_to, account_valid_to) < DATE '2021-03-03'
   OR passport IN (SELECT passport_num FROM passport_blacklist WHERE date_bl <= DATE '2021-03-03')
