-- Each distinct transaction row, whatever its batch.
SELECT DISTINCT * EXCLUDE (batch_date) FROM card_transactions
