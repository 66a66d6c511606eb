-- The transaction feed.
SELECT * FROM card_transactions
