-- Transactions whose terminal no snapshot lists.
SELECT transaction_id, card_num, transaction_date, terminal
FROM card_transactions ANTI JOIN terminal_snapshots ON terminal_id = terminal
