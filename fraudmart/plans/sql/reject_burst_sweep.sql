-- Hits of the rejection rule for each run length and span.
-- uses: sequenced
WITH settings AS (
    SELECT run_length, unnest([5, 10, 20, 30, 60]) AS span_minutes FROM (SELECT unnest([2, 3, 4, 5]) AS run_length)
), runs AS (
    SELECT t.card_num, run_length, t.transaction_date, min(p.transaction_date) AS first_ts
    FROM (SELECT *, seq_no - unnest(range(1, run_length + 1)) AS earlier_no
          FROM (SELECT *, unnest([2, 3, 4, 5]) AS run_length FROM sequenced WHERE result_1 = 'REJECT')) t
    JOIN sequenced p ON p.card_num = t.card_num AND p.seq_no = earlier_no AND p.oper_result = 'REJECT'
    GROUP BY t.card_num, t.seq_no, run_length, t.transaction_date
    HAVING count(*) = run_length
)
SELECT s.run_length, span_minutes, count(card_num) AS hits, count(DISTINCT card_num) AS n_cards
FROM settings s
LEFT JOIN runs r ON r.run_length = s.run_length AND transaction_date < first_ts + to_minutes(span_minutes)
GROUP BY ALL
