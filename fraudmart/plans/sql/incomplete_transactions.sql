-- Transactions without a card, a time or a terminal.
SELECT * FROM card_transactions WHERE card_num IS NULL OR transaction_date IS NULL OR terminal IS NULL
