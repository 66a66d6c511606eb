-- The terminal history in each mode.
-- uses: terminal_history, terminal_history_parity
SELECT 'corrected' AS mode, * FROM terminal_history UNION ALL SELECT 'parity', * FROM terminal_history_parity
