-- Quick changes of city from one card of a client to another.
-- uses: located, holders
SELECT client_id, transaction_id, transaction_date AS event_ts, card_num, city,
       lag(transaction_date) OVER w AS previous_ts, lag(card_num) OVER w AS previous_card,
       lag(city) OVER w AS previous_city
FROM located JOIN holders USING (card_num)
WHERE client_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW w AS (PARTITION BY client_id
             ORDER BY transaction_date, transaction_id NULLS FIRST, amount NULLS FIRST, card_num, oper_type NULLS FIRST,
                      oper_result NULLS FIRST, terminal NULLS FIRST, batch_date)
QUALIFY previous_card != card_num AND previous_city != city AND transaction_date < previous_ts + INTERVAL 1 HOUR
