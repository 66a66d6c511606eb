-- Clients whose passport is expired at the cutoff or blacklisted.
-- uses: unique_clients
SELECT * FROM (
    SELECT client_id, passport_num AS passport, concat_ws(' ', last_name, first_name, patronymic) AS fio, phone,
           coalesce(passport_valid_to < DATE '2021-03-03', false) AS expired,
           EXISTS (SELECT 1 FROM passport_blacklist b WHERE b.passport_num = c.passport_num) AS blacklisted
    FROM unique_clients c
) WHERE expired OR blacklisted
