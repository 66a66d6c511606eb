-- Each card's last row and its counts.
-- uses: sequenced
SELECT card_num, max(transaction_date) AS last_ts, last(terminal ORDER BY seq_no) AS last_terminal,
       last(oper_result ORDER BY seq_no) AS last_result,
       count(*) AS n_rows, count(*) FILTER (oper_result = 'REJECT') AS rejects
FROM sequenced GROUP BY card_num
