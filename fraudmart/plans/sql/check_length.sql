-- Text of more than 128 code points.
SELECT table_name, column_name, text_value, length(text_value)::INTEGER AS n_chars, count(*) AS n_rows
FROM (SELECT 'bank_clients' AS table_name, client_id, last_name, first_name, patronymic, passport_num, phone
      FROM bank_clients
      UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, account, client FROM bank_accounts
      UNION ALL BY NAME SELECT 'bank_cards' AS table_name, card_num, account FROM bank_cards
      UNION ALL BY NAME SELECT 'card_transactions' AS table_name, * EXCLUDE (transaction_date, batch_date)
                        FROM card_transactions
      UNION ALL BY NAME SELECT 'terminal_snapshots' AS table_name, * EXCLUDE (batch_date) FROM terminal_snapshots
      UNION ALL BY NAME SELECT 'passport_blacklist' AS table_name, passport_num FROM passport_blacklist)
UNPIVOT (text_value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
WHERE length(text_value) > 128
GROUP BY ALL
