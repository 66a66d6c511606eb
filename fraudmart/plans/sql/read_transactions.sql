-- Every data line of every transaction file.
-- uses: file_transactions
SELECT file_path, record_no, transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal
FROM file_transactions
