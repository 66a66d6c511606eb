-- Parents that are named but don't exist.
SELECT child_table, missing_key, count(*) AS n_rows
FROM (SELECT 'bank_accounts' AS child_table, client AS missing_key
      FROM bank_accounts ANTI JOIN bank_clients ON client_id = client
      UNION ALL SELECT 'bank_cards', account FROM bank_cards ANTI JOIN bank_accounts USING (account)
      UNION ALL SELECT 'card_transactions', card_num FROM card_transactions ANTI JOIN bank_cards USING (card_num))
WHERE missing_key IS NOT NULL
GROUP BY ALL
