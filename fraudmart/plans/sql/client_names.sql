-- Client names in both orders.
-- uses: unique_clients
SELECT client_id, concat_ws(' ', last_name, first_name, patronymic) AS fio,
       concat_ws(' ', first_name, last_name, patronymic) AS fio_given_first
FROM unique_clients
