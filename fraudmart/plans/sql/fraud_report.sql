-- The hits of the four corrected rules.
-- uses: rule_invalid_passport, rule_invalid_account, rule_city_change, rule_reject_burst
SELECT * FROM rule_invalid_passport
UNION ALL SELECT * FROM rule_invalid_account
UNION ALL SELECT * FROM rule_city_change
UNION ALL SELECT * FROM rule_reject_burst
