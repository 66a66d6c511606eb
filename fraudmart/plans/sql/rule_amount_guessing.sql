-- Successes after three rejections, each amount below the one before.
-- uses: after_bursts
SELECT transaction_id, card_num, transaction_date AS event_ts, amount_value,
       time_3 AS first_ts, amount_3 AS first_amount
FROM after_bursts
WHERE oper_result = 'SUCCESS' AND amount_value < amount_1 AND amount_1 < amount_2 AND amount_2 < amount_3
