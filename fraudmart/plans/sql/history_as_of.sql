-- The live versions at the default moment.
-- uses: terminal_history
SELECT * EXCLUDE (deleted_flg) FROM terminal_history
WHERE deleted_flg = 0 AND start_dttm <= '2021-03-02 00:00:00' AND end_dttm > '2021-03-02 00:00:00'
