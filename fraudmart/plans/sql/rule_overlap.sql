-- Transaction ids by the combination of rules that flag them.
-- uses: fraud_report
SELECT * EXCLUDE (transaction_id), count(*) AS n_ids
FROM (SELECT transaction_id,
             count(*) FILTER (event_type = 'invalid passport') > 0 AS invalid_passport,
             count(*) FILTER (event_type = 'invalid account') > 0 AS invalid_account,
             count(*) FILTER (event_type = 'suspicious location') > 0 AS suspicious_location,
             count(*) FILTER (event_type = 'suspicious sum') > 0 AS suspicious_sum
      FROM (SELECT DISTINCT transaction_id FROM card_transactions WHERE transaction_id IS NOT NULL)
      LEFT JOIN fraud_report USING (transaction_id)
      GROUP BY transaction_id)
GROUP BY ALL
