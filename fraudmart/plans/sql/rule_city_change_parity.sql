-- Every change of city along a card's distinct times and cities.
-- uses: parity_versions, holders
SELECT transaction_date::DATE AS event_dt, passport, coalesce(fio_given_first, '') AS fio, phone,
       'suspicious location' AS event_type, DATE '2021-03-03' AS report_dt
FROM (SELECT DISTINCT card_num, transaction_date, terminal_city
      FROM card_transactions LEFT JOIN parity_versions ON terminal_id = terminal
      WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL)
LEFT JOIN holders USING (card_num)
QUALIFY terminal_city
     != lag(terminal_city) OVER (PARTITION BY card_num ORDER BY transaction_date, terminal_city NULLS FIRST)
