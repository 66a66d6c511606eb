-- The loaded cards with their accounts and clients.
-- uses: loaded_holders, unique_clients
SELECT card_num, account, account_valid_to, client_id, passport, h.passport_valid_to,
       last_name, first_name, patronymic, h.phone
FROM loaded_holders h LEFT JOIN unique_clients USING (client_id)
