-- The load status of each card number.
-- uses: account_keys
SELECT card_num AS dim_key,
       CASE WHEN card_num IS NULL THEN 'null key'
            WHEN count(DISTINCT k) > 1 THEN 'repeated key'
            WHEN max(greatest(length(card_num), length(account))) > 128 THEN 'too long'
            WHEN bool_or(account IS NOT NULL AND parent.status IS DISTINCT FROM 'loaded') THEN 'no parent'
            ELSE 'loaded' END AS status,
       count(*) AS source_rows
FROM bank_cards k LEFT JOIN account_keys parent ON parent.dim_key = account GROUP BY card_num
