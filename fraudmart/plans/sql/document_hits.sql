-- The hits of the passport and account rules.
-- uses: rule_invalid_passport, rule_invalid_account
SELECT * FROM rule_invalid_passport UNION ALL SELECT * FROM rule_invalid_account
