-- The distinct times and first-seen cities of each card.
-- uses: parity_versions
SELECT DISTINCT card_num, transaction_date, terminal_city AS city
FROM card_transactions LEFT JOIN parity_versions ON terminal_id = terminal
WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL
