-- Cards that no transaction names.
-- uses: unique_cards
SELECT card_num, account, create_dt,
       coalesce(account IN (SELECT account FROM unique_cards SEMI JOIN card_transactions USING (card_num)), false)
           AS account_active
FROM unique_cards ANTI JOIN card_transactions USING (card_num)
