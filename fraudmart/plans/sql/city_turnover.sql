-- Operations and turnover by day, city and operation type.
-- uses: located
SELECT event_dt, city, oper_type, count(*) AS n_rows, count(*) FILTER (oper_result = 'REJECT') AS rejects,
       count(DISTINCT card_num) AS n_cards, coalesce(sum(amount_value) FILTER (oper_result = 'SUCCESS'), 0) AS turnover
FROM located GROUP BY ALL
