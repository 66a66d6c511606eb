-- Terminals that a snapshot drops.
-- uses: both_diffs
SELECT mode, batch_date, terminal_id,
       old_type AS terminal_type, old_city AS terminal_city, old_address AS terminal_address
FROM both_diffs WHERE change_type = 'deleted'
