-- Accounts that are expired at the cutoff, with holder and number of cards.
-- uses: unique_clients, unique_accounts, unique_cards
SELECT account, valid_to, passport_num AS passport, concat_ws(' ', last_name, first_name, patronymic) AS fio, phone,
       (SELECT count(*) FROM unique_cards k WHERE k.account = a.account) AS n_cards
FROM unique_accounts a LEFT JOIN unique_clients ON client_id = client
WHERE valid_to < DATE '2021-03-03'
