-- One row per blacklisted passport.
SELECT passport_num, min(date_bl) AS listed_from,
       min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date,
       coalesce(min(date_bl) < min(batch_date), false) AS backdated
FROM passport_blacklist WHERE passport_num IS NOT NULL GROUP BY passport_num
