-- Cards whose number has exactly one distinct row.
SELECT * FROM (SELECT DISTINCT * FROM bank_cards WHERE card_num IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY card_num) = 1
