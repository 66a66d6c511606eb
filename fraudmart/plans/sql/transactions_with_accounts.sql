-- Transactions on identifiable cards, with the account.
-- uses: unique_cards
SELECT transaction_id, card_num, transaction_date, account FROM card_transactions JOIN unique_cards USING (card_num)
