-- Terminals that a snapshot changes, with their old values.
-- uses: both_diffs
SELECT mode, batch_date, terminal_id,
       old_type AS terminal_type, old_city AS terminal_city, old_address AS terminal_address,
       concat_ws(',', if(old_type IS DISTINCT FROM new_type, 'terminal_type', NULL),
                      if(old_city IS DISTINCT FROM new_city, 'terminal_city', NULL),
                      if(old_address IS DISTINCT FROM new_address, 'terminal_address', NULL)) AS differing
FROM both_diffs WHERE change_type = 'changed'
