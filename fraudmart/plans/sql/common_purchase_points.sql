-- Terminals used by at least two cards before their first confirmed fraud.
WITH victims AS (
    SELECT card_num, min(transaction_date) AS defrauded_at
    FROM card_transactions JOIN fraud_reviews USING (transaction_id) WHERE is_fraud GROUP BY card_num
)
SELECT terminal, count(DISTINCT card_num) FILTER (transaction_date < defrauded_at) AS victim_cards,
       count(DISTINCT card_num) AS all_cards, victim_cards / all_cards AS victim_share
FROM card_transactions LEFT JOIN victims USING (card_num)
WHERE terminal IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY terminal
HAVING victim_cards >= 2
