-- Passports and accounts that expire within 30 days of the cutoff.
-- uses: unique_clients, unique_accounts, holders
WITH held AS (SELECT * FROM card_transactions JOIN holders USING (card_num))
SELECT document, owner_key, valid_to, (valid_to - DATE '2021-03-03')::INTEGER AS days_left, phone, n_transactions
FROM (SELECT 'passport' AS document, client_id AS owner_key, passport_valid_to AS valid_to, phone,
             (SELECT count(*) FROM held WHERE held.client_id = c.client_id) AS n_transactions
      FROM unique_clients c
      UNION ALL
      SELECT 'account', account, valid_to, phone, (SELECT count(*) FROM held WHERE held.account = a.account)
      FROM unique_accounts a LEFT JOIN unique_clients ON client_id = client)
WHERE days_left BETWEEN 0 AND 30
