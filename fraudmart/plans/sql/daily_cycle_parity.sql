-- For each day, the parity hits over everything loaded by then.
-- uses: run_days, loaded_transactions, parity_versions, holders
WITH so_far AS (
    SELECT * FROM loaded_transactions JOIN run_days ON batch_date <= report_dt LEFT JOIN holders USING (card_num)
), hits AS (
    SELECT DISTINCT transaction_date, passport, fio, phone, 'invalid passport' AS event_type, report_dt
    FROM so_far
    WHERE passport_valid_to < DATE '2021-03-03' OR passport_valid_to IS NOT NULL
      AND EXISTS (SELECT 1 FROM passport_blacklist b WHERE passport_num = passport AND b.batch_date <= report_dt)
    UNION ALL
    SELECT DISTINCT transaction_date, passport, fio, phone, 'invalid account', report_dt
    FROM so_far WHERE account_valid_to < DATE '2021-03-03'
    UNION ALL
    SELECT transaction_date, passport, fio_given_first, phone, 'suspicious location', report_dt
    FROM (SELECT DISTINCT report_dt, card_num, transaction_date, terminal_city, passport, fio_given_first, phone
          FROM so_far LEFT JOIN parity_versions ON terminal_id = terminal AND start_dttm <= report_dt
          WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL)
    QUALIFY terminal_city != lag(terminal_city) OVER (
        PARTITION BY report_dt, card_num ORDER BY transaction_date, terminal_city NULLS FIRST)
    UNION ALL
    SELECT transaction_date, passport, fio_given_first, phone, 'suspicious sum', report_dt
    FROM so_far WHERE transaction_date IS NOT NULL
    WINDOW w AS (PARTITION BY report_dt, card_num
                 ORDER BY transaction_date, transaction_id NULLS FIRST, amount NULLS FIRST, oper_type NULLS FIRST,
                          oper_result NULLS FIRST, terminal NULLS FIRST, batch_date)
    QUALIFY lag(oper_result, 1) OVER w = 'REJECT' AND lag(oper_result, 2) OVER w = 'REJECT'
        AND lag(oper_result, 3) OVER w = 'REJECT'
        AND transaction_date < lag(transaction_date, 3) OVER w + INTERVAL 30 MINUTE
)
SELECT transaction_date::DATE AS event_dt, passport, coalesce(fio, '') AS fio, phone, event_type, report_dt FROM hits
