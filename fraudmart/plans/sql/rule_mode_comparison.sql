-- Groups in which the two reports have different numbers of rows.
-- uses: fraud_report, fraud_report_parity
SELECT event_type, event_dt, passport,
       count(*) FILTER (is_parity) AS parity_hits, count(*) FILTER (NOT is_parity) AS corrected_hits
FROM (SELECT *, true AS is_parity FROM fraud_report_parity
      UNION ALL BY NAME SELECT *, false AS is_parity FROM fraud_report)
GROUP BY event_type, event_dt, passport
HAVING parity_hits != corrected_hits
