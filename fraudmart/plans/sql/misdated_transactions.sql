-- Transactions delivered on another day than their own.
SELECT *, transaction_date::DATE AS event_dt FROM card_transactions WHERE event_dt != batch_date
