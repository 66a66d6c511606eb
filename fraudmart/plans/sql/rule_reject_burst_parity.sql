-- Transactions after a burst of rejections, where rows without a card form one sequence.
-- uses: holders
SELECT transaction_date::DATE AS event_dt, passport, coalesce(fio_given_first, '') AS fio, phone,
       'suspicious sum' AS event_type, DATE '2021-03-03' AS report_dt
FROM card_transactions LEFT JOIN holders USING (card_num)
WHERE transaction_date IS NOT NULL
WINDOW w AS (PARTITION BY card_num
             ORDER BY transaction_date, transaction_id NULLS FIRST, amount NULLS FIRST, oper_type NULLS FIRST,
                      oper_result NULLS FIRST, terminal NULLS FIRST, batch_date)
QUALIFY lag(oper_result, 1) OVER w = 'REJECT' AND lag(oper_result, 2) OVER w = 'REJECT'
    AND lag(oper_result, 3) OVER w = 'REJECT'
    AND transaction_date < lag(transaction_date, 3) OVER w + INTERVAL 30 MINUTE
