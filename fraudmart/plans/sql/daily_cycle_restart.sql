-- The stored rows of each day after an uninterrupted daily job.
-- uses: run_days, loaded_transactions, versions, daily_cycle
SELECT d.report_dt AS batch_date,
       (SELECT count(*) FROM passport_blacklist b WHERE b.batch_date = d.report_dt) AS blacklist_rows,
       (SELECT count(*) FROM loaded_transactions t WHERE t.batch_date = d.report_dt) AS transaction_rows,
       (SELECT count(*) FROM versions WHERE start_dttm = d.report_dt) AS versions_opened,
       (SELECT count(*) FROM daily_cycle r WHERE r.report_dt = d.report_dt) AS report_rows
FROM run_days d
