-- Every transaction with its holder, if known.
-- uses: holders
SELECT transaction_id, card_num, transaction_date, passport, coalesce(fio, '') AS fio, phone
FROM card_transactions LEFT JOIN holders USING (card_num)
