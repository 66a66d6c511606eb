-- The load status of every key of the three dimensions.
-- uses: client_keys, account_keys, card_keys
SELECT 'clients' AS dimension, * FROM client_keys
UNION ALL SELECT 'accounts', * FROM account_keys
UNION ALL SELECT 'cards', * FROM card_keys
