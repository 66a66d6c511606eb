-- Each account with its client, if known.
-- uses: unique_accounts, client_contacts
SELECT account, valid_to AS account_valid_to, client_id, passport, coalesce(fio, '') AS fio, phone
FROM unique_accounts LEFT JOIN client_contacts ON client_id = client
