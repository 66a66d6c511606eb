-- What each snapshot changes under each mode. In parity mode it is compared with the first-seen values.
-- uses: snapshot_diff, parity_versions, kept_terminals
SELECT 'corrected' AS mode, * FROM snapshot_diff
UNION ALL
SELECT 'parity', v.start_dttm::DATE, v.terminal_id,
       CASE WHEN v.deleted_flg = 1 THEN 'deleted'
            WHEN v.start_dttm = min(v.start_dttm) OVER (PARTITION BY v.terminal_id) THEN 'new' ELSE 'changed' END,
       v.terminal_type, v.terminal_city, v.terminal_address, s.terminal_type, s.terminal_city, s.terminal_address
FROM parity_versions v
LEFT JOIN kept_terminals s ON s.terminal_id = v.terminal_id AND s.batch_date = v.start_dttm::DATE
