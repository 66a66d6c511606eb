-- Accounts whose number has exactly one distinct row.
SELECT * FROM (SELECT DISTINCT * FROM bank_accounts WHERE account IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY account) = 1
