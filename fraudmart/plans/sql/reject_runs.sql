-- Longest stretches of at least three rejections on a card.
-- uses: sequenced
SELECT runs.*, next_row.oper_result AS next_result
FROM (SELECT card_num, min(seq_no) AS first_seq_no, count(*) AS n_rejects, min(transaction_date) AS first_ts,
             max(transaction_date) AS last_ts, count(DISTINCT terminal) AS n_terminals
      FROM (SELECT *, seq_no - row_number() OVER (PARTITION BY card_num ORDER BY seq_no) AS run
            FROM sequenced WHERE oper_result = 'REJECT')
      GROUP BY card_num, run
      HAVING count(*) >= 3) runs
LEFT JOIN sequenced next_row ON next_row.card_num = runs.card_num AND next_row.seq_no = first_seq_no + n_rejects
