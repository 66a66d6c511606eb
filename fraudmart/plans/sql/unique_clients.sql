-- Clients whose id has exactly one distinct row.
SELECT * FROM (SELECT DISTINCT * FROM bank_clients WHERE client_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY client_id) = 1
