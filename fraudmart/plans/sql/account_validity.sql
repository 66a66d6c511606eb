-- Whether each account is expired on the date of the default cutoff.
-- uses: unique_accounts
SELECT account, valid_to, (valid_to < DATE '2021-03-03') IS TRUE AS expired FROM unique_accounts
