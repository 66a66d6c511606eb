-- The streamed daily job stores the same report as the scheduled one.
-- uses: daily_cycle
SELECT * FROM daily_cycle
