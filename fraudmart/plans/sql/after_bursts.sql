-- Transactions that follow three rejections, the first less than 30 minutes before.
-- uses: sequenced
SELECT * FROM sequenced
WHERE result_1 = 'REJECT' AND result_2 = 'REJECT' AND result_3 = 'REJECT'
  AND transaction_date < time_3 + INTERVAL 30 MINUTE
