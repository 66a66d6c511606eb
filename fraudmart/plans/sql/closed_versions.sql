-- The ended versions in each mode.
-- uses: both_histories
SELECT * FROM both_histories WHERE end_dttm != '2999-12-31 23:59:59'
