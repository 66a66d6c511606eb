-- The fraud report by day and rule, with subtotals.
-- uses: fraud_report
SELECT event_dt, event_type, count(*) AS hits, count(DISTINCT card_num) AS n_cards,
       count(DISTINCT passport) AS n_passports
FROM fraud_report GROUP BY CUBE (event_dt, event_type) HAVING count(*) > 0
