-- The undeleted versions in each mode.
-- uses: both_histories
SELECT * FROM both_histories WHERE deleted_flg = 0
