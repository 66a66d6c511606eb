-- The transactions of the accepted files.
-- uses: file_transactions, audit_transaction_files
SELECT file_path, transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, batch_date
FROM file_transactions JOIN audit_transaction_files USING (file_path) WHERE status = 'accepted'
