-- Runs of consecutive snapshots that list a terminal in one city.
-- uses: kept_terminals, snapshot_days
SELECT terminal_id, min(batch_date) AS first_day, max(batch_date) AS last_day, terminal_city, count(*) AS n_snapshots,
       lag(terminal_city) OVER (PARTITION BY terminal_id ORDER BY min(batch_date)) AS previous_city
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY terminal_id, terminal_city ORDER BY batch_date) AS stay
      FROM kept_terminals JOIN snapshot_days USING (batch_date))
GROUP BY terminal_id, terminal_city, stay
