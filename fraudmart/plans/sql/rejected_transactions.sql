-- The rejections.
SELECT * FROM card_transactions WHERE oper_result = 'REJECT'
