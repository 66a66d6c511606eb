-- The hits of the four parity rules.
-- uses: rule_invalid_passport_parity, rule_invalid_account_parity, rule_city_change_parity, rule_reject_burst_parity
SELECT * FROM rule_invalid_passport_parity
UNION ALL SELECT * FROM rule_invalid_account_parity
UNION ALL SELECT * FROM rule_city_change_parity
UNION ALL SELECT * FROM rule_reject_burst_parity
