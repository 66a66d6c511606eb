-- The days on which any feed delivered rows.
SELECT batch_date AS report_dt FROM card_transactions
UNION SELECT batch_date FROM terminal_snapshots
UNION SELECT batch_date FROM passport_blacklist
