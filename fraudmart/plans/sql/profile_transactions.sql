-- A profile of each text column of each batch.
SELECT batch_date, column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS n_empty, count(value) AS n_distinct,
       max(length(value))::INTEGER AS max_chars,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM (SELECT batch_date, column_name, value, count(*) AS n
      FROM card_transactions
      UNPIVOT INCLUDE NULLS
          (value FOR column_name IN (transaction_id, amount, card_num, oper_type, oper_result, terminal))
      GROUP BY ALL)
GROUP BY batch_date, column_name
