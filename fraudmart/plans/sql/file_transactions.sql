-- The data lines of the transaction files, bound by header name, with the time both as text and parsed.
-- uses: file_lines
SELECT *, CASE WHEN strftime(try_cast(time_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time_text
                AND length(time_text) = 19
                AND time_text >= '0001' THEN try_cast(time_text AS TIMESTAMP) END AS transaction_date
FROM (SELECT file_path, record_no, odd_quotes,
             fields[list_position(header, 'transaction_id')] AS transaction_id,
             fields[list_position(header, 'transaction_date')] AS time_text,
             fields[list_position(header, 'amount')] AS amount,
             fields[list_position(header, 'card_num')] AS card_num,
             fields[list_position(header, 'oper_type')] AS oper_type,
             fields[list_position(header, 'oper_result')] AS oper_result,
             fields[list_position(header, 'terminal')] AS terminal
      FROM file_lines WHERE record_no > 0)
