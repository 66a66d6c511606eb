-- The verdict on each transaction file.
-- uses: file_lines, file_transactions
SELECT file_path, batch_date,
       CASE WHEN batch_date IS NULL THEN 'bad name'
            WHEN file_path NOT IN (SELECT file_path FROM file_lines WHERE list_has_all(header,
                ['transaction_id', 'transaction_date', 'amount', 'card_num', 'oper_type', 'oper_result', 'terminal']))
                THEN 'missing header'
            WHEN file_path IN (SELECT file_path FROM file_lines WHERE odd_quotes OR len(fields) > len(header))
                THEN 'bad line'
            WHEN file_path IN (SELECT file_path FROM file_transactions
                               WHERE greatest(length(transaction_id), length(time_text), length(amount),
                                              length(card_num), length(oper_type), length(oper_result),
                                              length(terminal)) > 128) THEN 'too long'
            WHEN file_path IN (SELECT file_path FROM file_transactions
                               WHERE time_text IS NOT NULL AND transaction_date IS NULL) THEN 'bad time'
            WHEN file_path IN (SELECT file_path FROM file_transactions ANTI JOIN bank_cards USING (card_num)
                               WHERE card_num IS NOT NULL) THEN 'unknown card'
            ELSE 'accepted' END AS status,
       (SELECT count(*) FROM file_transactions t WHERE t.file_path = f.file_path) AS data_lines
FROM (SELECT file_path, try_strptime(regexp_extract(file_path, '([0-9]{8})\.[^./]*$', 1), '%d%m%Y')::DATE AS batch_date
      FROM transaction_files) f
