-- Each transaction with the terminal version of its time.
-- uses: versions
SELECT transaction_id, transaction_date, card_num, terminal,
       CASE deleted_flg WHEN 0 THEN 'live' WHEN 1 THEN 'deleted' ELSE 'unknown' END AS terminal_state,
       if(deleted_flg = 0, v.terminal_type, NULL) AS terminal_type,
       if(deleted_flg = 0, v.terminal_city, NULL) AS terminal_city,
       if(deleted_flg = 0, v.terminal_address, NULL) AS terminal_address
FROM card_transactions
LEFT JOIN versions v ON terminal_id = terminal AND start_dttm <= transaction_date AND transaction_date < end_dttm
