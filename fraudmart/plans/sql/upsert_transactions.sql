-- The winning row of each transaction id, and the batch that first brought the id.
SELECT *, min(batch_date) OVER (PARTITION BY transaction_id) AS first_batch_date
FROM card_transactions
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY batch_date DESC, transaction_date DESC NULLS LAST, amount DESC NULLS LAST, card_num DESC NULLS LAST,
             oper_type DESC NULLS LAST, oper_result DESC NULLS LAST, terminal DESC NULLS LAST) = 1
