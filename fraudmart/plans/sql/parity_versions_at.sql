-- The parity versions at the default moment.
-- uses: terminal_history_parity
SELECT * FROM terminal_history_parity WHERE '2021-03-02 00:00:00' BETWEEN start_dttm AND end_dttm
