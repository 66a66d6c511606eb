-- Each snapshot compared with the one before it.
-- uses: kept_terminals, snapshot_days
SELECT coalesce(n.batch_date, o.next_day) AS batch_date, coalesce(n.terminal_id, o.terminal_id) AS terminal_id,
       CASE WHEN o.terminal_id IS NULL THEN 'new' WHEN n.terminal_id IS NULL THEN 'deleted'
            ELSE 'changed' END AS change_type,
       o.terminal_type AS old_type, o.terminal_city AS old_city, o.terminal_address AS old_address,
       n.terminal_type AS new_type, n.terminal_city AS new_city, n.terminal_address AS new_address
FROM kept_terminals n
FULL JOIN (SELECT * FROM kept_terminals JOIN snapshot_days USING (batch_date) WHERE next_day IS NOT NULL) o
       ON o.terminal_id = n.terminal_id AND o.next_day = n.batch_date
WHERE o.terminal_id IS DISTINCT FROM n.terminal_id OR o.terminal_type IS DISTINCT FROM n.terminal_type
   OR o.terminal_city IS DISTINCT FROM n.terminal_city OR o.terminal_address IS DISTINCT FROM n.terminal_address
