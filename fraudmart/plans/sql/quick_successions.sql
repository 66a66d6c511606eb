-- Transactions less than an hour after the card's previous one.
-- uses: gaps_between_transactions
SELECT * FROM gaps_between_transactions WHERE gap_seconds < 3600
