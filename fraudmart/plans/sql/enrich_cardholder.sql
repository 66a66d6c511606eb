-- The cardholder lookup.
-- uses: holders
SELECT * EXCLUDE (fio_given_first) FROM holders
