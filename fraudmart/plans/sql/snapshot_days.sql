-- The days that have a snapshot, numbered, each with the next one.
SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS day_no,
       lead(batch_date) OVER (ORDER BY batch_date) AS next_day
FROM (SELECT DISTINCT batch_date FROM terminal_snapshots)
