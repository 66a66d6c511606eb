-- The load status of each client id.
SELECT client_id AS dim_key,
       CASE WHEN client_id IS NULL THEN 'null key'
            WHEN count(DISTINCT c) > 1 THEN 'repeated key'
            WHEN max(greatest(length(client_id), length(last_name), length(first_name), length(patronymic),
                              length(passport_num), length(phone))) > 128 THEN 'too long'
            ELSE 'loaded' END AS status,
       count(*) AS source_rows
FROM bank_clients c GROUP BY client_id
