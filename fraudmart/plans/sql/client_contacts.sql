-- Clients in the report's columns.
-- uses: unique_clients
SELECT client_id, passport_num AS passport, concat_ws(' ', last_name, first_name, patronymic) AS fio, phone
FROM unique_clients
