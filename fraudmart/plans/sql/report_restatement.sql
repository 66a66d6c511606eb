-- Each day's report minus the previous day's.
-- uses: hits_by_day, run_days
SELECT changed_on AS batch_date, transaction_id, card_num, event_ts, event_type, sum(sign)::BIGINT AS delta
FROM (SELECT *, unnest([report_dt, next_day]) AS changed_on, unnest([1, -1]) AS sign
      FROM hits_by_day
      JOIN (SELECT report_dt, lead(report_dt) OVER (ORDER BY report_dt) AS next_day FROM run_days) USING (report_dt)
      WHERE scope = 'feeds')
WHERE changed_on IS NOT NULL
GROUP BY changed_on, transaction_id, card_num, event_ts, event_type
HAVING sum(sign) != 0
