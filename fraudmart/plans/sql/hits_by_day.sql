-- For each day, the corrected hits over everything delivered by then: in the 'warehouse', and in the raw 'feeds'.
-- uses: run_days, loaded_transactions, priced, versions, holders
WITH so_far AS (
    SELECT * FROM (SELECT 'warehouse' AS scope, * FROM loaded_transactions
                   UNION ALL SELECT 'feeds', * EXCLUDE (event_dt) FROM priced)
    JOIN run_days ON batch_date <= report_dt
    WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL
), judged AS (
    SELECT t.*, passport, fio, phone,
           transaction_date::DATE > passport_valid_to OR transaction_date::DATE >= (
               SELECT min(date_bl) FROM passport_blacklist b WHERE passport_num = passport AND b.batch_date <= report_dt
           ) AS "invalid passport",
           transaction_date::DATE > account_valid_to AS "invalid account",
           terminal_city != lag(terminal_city) OVER w
               AND transaction_date < lag(transaction_date) OVER w + INTERVAL 1 HOUR AS "suspicious location",
           lag(oper_result, 1) OVER w = 'REJECT' AND lag(oper_result, 2) OVER w = 'REJECT'
               AND lag(oper_result, 3) OVER w = 'REJECT'
               AND transaction_date < lag(transaction_date, 3) OVER w + INTERVAL 30 MINUTE AS "suspicious sum"
    FROM so_far t
    LEFT JOIN holders h ON h.card_num = t.card_num
    LEFT JOIN (SELECT * FROM versions WHERE deleted_flg = 0)
           ON terminal_id = terminal AND start_dttm <= least(transaction_date, report_dt::TIMESTAMP)
          AND least(transaction_date, report_dt::TIMESTAMP) < end_dttm
    WINDOW w AS (PARTITION BY scope, report_dt, t.card_num
                 ORDER BY transaction_date, transaction_id NULLS FIRST, amount NULLS FIRST, oper_type NULLS FIRST,
                          oper_result NULLS FIRST, terminal NULLS FIRST, batch_date)
)
SELECT scope, batch_date, transaction_id, card_num, transaction_date AS event_ts, transaction_date::DATE AS event_dt,
       passport, coalesce(fio, '') AS fio, phone, event_type, report_dt
FROM judged
UNPIVOT (is_hit FOR event_type IN ("invalid passport", "invalid account", "suspicious location", "suspicious sum"))
WHERE is_hit
