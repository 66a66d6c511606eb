-- Each day's corrected hits on that day's own batch.
-- uses: hits_by_day
SELECT * EXCLUDE (scope, batch_date) FROM hits_by_day WHERE scope = 'warehouse' AND batch_date = report_dt
