-- Transactions with the city of their terminal at their time.
-- uses: priced, versions
SELECT t.*, v.terminal_city AS city
FROM priced t
LEFT JOIN (SELECT * FROM versions WHERE deleted_flg = 0) v
       ON terminal_id = terminal AND start_dttm <= transaction_date AND transaction_date < end_dttm
