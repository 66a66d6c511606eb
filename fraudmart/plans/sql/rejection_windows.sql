-- Thirty minutes either side of each rejection.
SELECT transaction_id, card_num, transaction_date, transaction_date - INTERVAL 30 MINUTE AS opens_after,
       transaction_date + INTERVAL 30 MINUTE AS closes_before
FROM card_transactions WHERE oper_result = 'REJECT' AND card_num IS NOT NULL AND transaction_date IS NOT NULL
