-- Transactions with a card and a time, beside their predecessors on the card.
-- uses: located
SELECT *, row_number() OVER w AS seq_no, lag(city) OVER w AS previous_city,
       lag(transaction_date, 1) OVER w AS time_1, lag(transaction_date, 3) OVER w AS time_3,
       lag(oper_result, 1) OVER w AS result_1, lag(oper_result, 2) OVER w AS result_2,
       lag(oper_result, 3) OVER w AS result_3,
       lag(amount_value, 1) OVER w AS amount_1, lag(amount_value, 2) OVER w AS amount_2,
       lag(amount_value, 3) OVER w AS amount_3
FROM located
WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL
WINDOW w AS (PARTITION BY card_num
             ORDER BY transaction_date, transaction_id NULLS FIRST, amount NULLS FIRST, oper_type NULLS FIRST,
                      oper_result NULLS FIRST, terminal NULLS FIRST, batch_date)
