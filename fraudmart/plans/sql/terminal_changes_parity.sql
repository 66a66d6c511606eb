-- The parity versions beside those that they close, when each snapshot is loaded at 03:15 on the next day.
-- uses: parity_versions
SELECT start_dttm::DATE AS batch_date, terminal_id,
       CASE WHEN closed IS NULL THEN 'new' WHEN deleted_flg = 1 THEN 'deleted' ELSE 'changed' END AS change_type,
       terminal_type, terminal_city, terminal_address, loaded::VARCHAR AS start_dttm,
       closed::VARCHAR AS closed_start_dttm,
       if(closed IS NULL, NULL, loaded - INTERVAL 1 SECOND)::VARCHAR AS closed_end_dttm
FROM (
    SELECT *, start_dttm + INTERVAL '27 hours 15 minutes' AS loaded,
           lag(loaded) OVER (PARTITION BY terminal_id ORDER BY start_dttm) AS closed
    FROM parity_versions
)
