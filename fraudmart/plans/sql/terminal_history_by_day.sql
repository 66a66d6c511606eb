-- Merging one snapshot at a time gives the same history as merging them together.
-- uses: terminal_history
SELECT * FROM terminal_history
