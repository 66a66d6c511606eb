-- The share of each terminal's transaction ids that the report names.
-- uses: fraud_report
SELECT terminal, count(*) AS n_ids, count(*) FILTER (flagged) AS flagged_ids, flagged_ids / n_ids AS hit_rate
FROM (SELECT DISTINCT terminal, transaction_id, transaction_id IN (SELECT transaction_id FROM fraud_report) AS flagged
      FROM card_transactions WHERE terminal IS NOT NULL AND transaction_id IS NOT NULL)
GROUP BY terminal
