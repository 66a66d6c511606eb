-- The hundred passports that trip the most rules.
-- uses: fraud_report
SELECT passport, row_number() OVER (ORDER BY n_rules DESC, hits DESC, passport)::INTEGER AS risk_rank,
       n_rules, hits, n_cards, first_ts, last_ts
FROM (SELECT passport, count(DISTINCT event_type) AS n_rules, count(*) AS hits, count(DISTINCT card_num) AS n_cards,
             min(event_ts) AS first_ts, max(event_ts) AS last_ts
      FROM fraud_report WHERE passport IS NOT NULL GROUP BY passport)
QUALIFY risk_rank <= 100
