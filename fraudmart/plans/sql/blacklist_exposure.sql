-- Successful operations under each blacklisted passport.
-- uses: priced, holders
SELECT passport, listed_from, known_from, count(*) AS n_rows, coalesce(sum(amount_value), 0) AS total_amount,
       coalesce(sum(amount_value) FILTER (event_dt < known_from), 0) AS amount_before_known
FROM priced JOIN holders USING (card_num)
JOIN (SELECT passport_num, min(date_bl) AS listed_from, min(batch_date) AS known_from
      FROM passport_blacklist GROUP BY ALL)
  ON passport_num = passport
WHERE oper_result = 'SUCCESS' AND event_dt >= listed_from
GROUP BY ALL
