-- The streamed load stores the same rows as the scheduled one.
-- uses: load_transaction_files
SELECT * FROM load_transaction_files
