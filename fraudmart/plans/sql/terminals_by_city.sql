-- Today's terminals by city and type.
-- uses: versions
SELECT terminal_city, terminal_type, count(*) AS n_terminals
FROM versions WHERE deleted_flg = 0 AND start_dttm <= localtimestamp AND localtimestamp < end_dttm
GROUP BY ALL
