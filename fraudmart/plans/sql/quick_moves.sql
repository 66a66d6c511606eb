-- Transactions in another city than the card's previous one, less than an hour after it.
-- uses: sequenced
SELECT * FROM sequenced WHERE city != previous_city AND transaction_date < time_1 + INTERVAL 1 HOUR
