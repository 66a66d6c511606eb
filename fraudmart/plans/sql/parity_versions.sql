-- The parity terminal history: the first-seen values again on each day of absence or difference.
-- uses: kept_terminals, snapshot_days
SELECT f.terminal_id, f.terminal_type, f.terminal_city, f.terminal_address, d.batch_date::TIMESTAMP AS start_dttm,
       coalesce(lead(d.batch_date::TIMESTAMP) OVER (PARTITION BY f.terminal_id ORDER BY d.batch_date)
                    - INTERVAL 1 SECOND,
                TIMESTAMP '2999-12-31 23:59:59') AS end_dttm,
       (s.terminal_id IS NULL)::INTEGER AS deleted_flg
FROM (SELECT * FROM kept_terminals QUALIFY row_number() OVER (PARTITION BY terminal_id ORDER BY batch_date) = 1) f
JOIN snapshot_days d ON d.batch_date >= f.batch_date
LEFT JOIN kept_terminals s ON s.terminal_id = f.terminal_id AND s.batch_date = d.batch_date
WHERE d.batch_date = f.batch_date OR s.terminal_id IS NULL OR s.terminal_type != f.terminal_type
   OR s.terminal_city != f.terminal_city OR s.terminal_address != f.terminal_address
