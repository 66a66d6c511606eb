-- The parity versions at the default moment, compared with the latest snapshot by then.
-- uses: parity_versions, kept_terminals
SELECT v.terminal_id, v.terminal_type, v.terminal_city, v.terminal_address,
       CASE WHEN s.terminal_id IS NULL THEN 'gone'
            WHEN v.deleted_flg = 1 THEN 'wrongly deleted'
            WHEN s.terminal_type IS DISTINCT FROM v.terminal_type OR s.terminal_city IS DISTINCT FROM v.terminal_city
              OR s.terminal_address IS DISTINCT FROM v.terminal_address THEN 'stale'
            ELSE 'none' END AS drift
FROM parity_versions v
LEFT JOIN (SELECT * FROM kept_terminals
           WHERE batch_date = (SELECT max(batch_date) FROM terminal_snapshots WHERE batch_date <= DATE '2021-03-03')) s
       ON s.terminal_id = v.terminal_id
WHERE TIMESTAMP '2021-03-03 23:59:59' BETWEEN v.start_dttm AND v.end_dttm
