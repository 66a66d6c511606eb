-- Ids with more than one variant, and the columns that vary.
SELECT transaction_id, count(*) AS n_rows,
       count(DISTINCT (transaction_date, amount, card_num, oper_type, oper_result, terminal)) AS n_variants,
       concat_ws(',', if(count(DISTINCT [transaction_date]) > 1, 'transaction_date', NULL),
                      if(count(DISTINCT [amount]) > 1, 'amount', NULL),
                      if(count(DISTINCT [card_num]) > 1, 'card_num', NULL),
                      if(count(DISTINCT [oper_type]) > 1, 'oper_type', NULL),
                      if(count(DISTINCT [oper_result]) > 1, 'oper_result', NULL),
                      if(count(DISTINCT [terminal]) > 1, 'terminal', NULL)) AS differing
FROM card_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING n_variants > 1
