-- Transactions with their day and their numeric amount.
SELECT *, transaction_date::DATE AS event_dt,
       CASE WHEN regexp_full_match(amount, '-?[0-9]{1,16}([.,][0-9]{1,2})?')
            THEN replace(amount, ',', '.')::DECIMAL(18, 2) END AS amount_value
FROM card_transactions
