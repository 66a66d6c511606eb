-- Each rule against the analysts' verdicts.
-- uses: fraud_report
WITH judged AS (
    SELECT transaction_id, bool_or(is_fraud) AS is_fraud
    FROM fraud_reviews SEMI JOIN card_transactions USING (transaction_id)
    WHERE is_fraud IS NOT NULL GROUP BY transaction_id
), counted AS (
    SELECT event_type, count(transaction_id) AS flagged, count(*) FILTER (is_fraud) AS caught,
           (SELECT count(*) FROM judged WHERE is_fraud) AS frauds
    FROM (SELECT unnest(['invalid passport', 'invalid account', 'suspicious location', 'suspicious sum']) AS event_type)
    LEFT JOIN (SELECT DISTINCT event_type, transaction_id, is_fraud
               FROM fraud_report JOIN judged USING (transaction_id))
         USING (event_type)
    GROUP BY event_type
)
SELECT event_type, flagged, caught, frauds - caught AS missed,
       caught / nullif(flagged, 0) AS hit_precision, caught / nullif(frauds, 0) AS hit_recall
FROM counted
