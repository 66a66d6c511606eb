-- The load status of each account number.
-- uses: client_keys
SELECT account AS dim_key,
       CASE WHEN account IS NULL THEN 'null key'
            WHEN count(DISTINCT a) > 1 THEN 'repeated key'
            WHEN max(greatest(length(account), length(client))) > 128 THEN 'too long'
            WHEN bool_or(client IS NOT NULL AND parent.status IS DISTINCT FROM 'loaded') THEN 'no parent'
            ELSE 'loaded' END AS status,
       count(*) AS source_rows
FROM bank_accounts a LEFT JOIN client_keys parent ON parent.dim_key = client GROUP BY account
