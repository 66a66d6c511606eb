-- Transactions at terminals without a live version, by terminal and reason.
-- uses: join_history, versions
SELECT terminal,
       CASE WHEN listed_at IS NULL THEN 'never listed' WHEN transaction_date < listed_at THEN 'not yet listed'
            ELSE 'deleted' END AS reason,
       count(*) AS n_rows, count(DISTINCT card_num) AS n_cards,
       min(transaction_date) AS first_ts, max(transaction_date) AS last_ts
FROM join_history
LEFT JOIN (SELECT terminal_id, min(start_dttm) AS listed_at FROM versions GROUP BY ALL) ON terminal_id = terminal
WHERE terminal IS NOT NULL AND transaction_date IS NOT NULL AND terminal_state != 'live'
GROUP BY ALL
