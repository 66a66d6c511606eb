-- The behaviour of each card, from which segments are learnt.
SELECT card_num, count(*) AS n_rows, count(*) FILTER (oper_result = 'REJECT') / n_rows AS reject_share,
       count(*) FILTER (oper_type = 'WITHDRAW') / n_rows AS cash_share,
       count(*) FILTER (hour(transaction_date) < 6) / n_rows AS night_share
FROM card_transactions WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY card_num
