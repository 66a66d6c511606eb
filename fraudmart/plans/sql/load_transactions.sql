-- The transactions whose text fits and whose card, if any, was issued.
-- uses: priced
SELECT * EXCLUDE (event_dt) FROM priced
WHERE greatest(0, length(transaction_id), length(amount), length(card_num), length(oper_type), length(oper_result),
               length(terminal)) <= 128
  AND (card_num IS NULL OR card_num IN (SELECT card_num FROM bank_cards))
