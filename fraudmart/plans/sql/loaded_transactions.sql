-- The transactions that the daily job stores: their card, if any, is a loaded one.
-- uses: load_transactions, loaded_holders
SELECT * FROM load_transactions WHERE card_num IS NULL OR card_num IN (SELECT card_num FROM loaded_holders)
