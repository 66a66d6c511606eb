-- Passports that are expired at the default cutoff.
-- uses: unique_clients
SELECT client_id, passport_num, passport_valid_to FROM unique_clients WHERE passport_valid_to < DATE '2021-03-03'
