-- Clients whose passport is listed.
-- uses: unique_clients
SELECT client_id, passport_num FROM unique_clients SEMI JOIN passport_blacklist USING (passport_num)
