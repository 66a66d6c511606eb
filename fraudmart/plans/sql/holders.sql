-- Each card with its account and client, and the client's name in both orders.
-- uses: unique_clients, unique_accounts, unique_cards
SELECT k.card_num, k.account, a.valid_to AS account_valid_to, c.client_id, c.passport_num AS passport,
       c.passport_valid_to, concat_ws(' ', c.last_name, c.first_name, c.patronymic) AS fio, c.phone,
       concat_ws(' ', c.first_name, c.last_name, c.patronymic) AS fio_given_first
FROM unique_cards k
LEFT JOIN unique_accounts a ON a.account = k.account
LEFT JOIN unique_clients c ON c.client_id = a.client
