-- The corrected history with inclusive ends.
-- uses: versions
SELECT * REPLACE (start_dttm::VARCHAR AS start_dttm,
                  if(year(end_dttm) = 2999, end_dttm, end_dttm - INTERVAL 1 SECOND)::VARCHAR AS end_dttm)
FROM versions
