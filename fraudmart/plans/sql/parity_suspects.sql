-- Clients with an expired or listed passport; the parity rule overlooks those without an expiry.
-- uses: suspect_clients, unique_clients
SELECT client_id, passport_num, passport_valid_to IS NULL AS overlooks
FROM unique_clients SEMI JOIN suspect_clients USING (client_id)
