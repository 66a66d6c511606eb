-- Amounts more than ten median deviations above their card's median.
-- uses: priced
WITH amounts AS (
    SELECT transaction_id, card_num, amount_value FROM priced WHERE amount_value IS NOT NULL
), medians AS (
    SELECT card_num, list_sort(list(amount_value))[(count(*) + 1) // 2] AS median_amount
    FROM amounts GROUP BY card_num HAVING count(*) >= 10
), deviations AS (
    SELECT card_num, median_amount,
           list_sort(list(abs(amount_value::DECIMAL(19, 2) - median_amount)))[(count(*) + 1) // 2]::DECIMAL(19, 2)
               AS median_deviation
    FROM amounts JOIN medians USING (card_num) GROUP BY card_num, median_amount
)
SELECT * FROM amounts JOIN deviations USING (card_num)
WHERE median_deviation > 0 AND amount_value::DECIMAL(30, 2) - median_amount > 10 * median_deviation
