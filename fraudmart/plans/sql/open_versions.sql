-- Each terminal's latest version with its id.
-- uses: terminal_history
SELECT *,
       md5(json_object('terminal_id', terminal_id, 'start_dttm', replace(start_dttm, ' ', 'T') || '.000')) AS version_id
FROM terminal_history WHERE end_dttm = '2999-12-31 23:59:59'
