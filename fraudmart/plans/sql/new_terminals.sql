-- Terminals that a snapshot adds.
-- uses: both_diffs
SELECT mode, batch_date, terminal_id,
       new_type AS terminal_type, new_city AS terminal_city, new_address AS terminal_address
FROM both_diffs WHERE change_type = 'new'
