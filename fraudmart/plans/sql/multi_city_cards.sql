-- Cards seen in more than one city by either terminal history.
-- uses: located, parity_versions
SELECT card_num, count(DISTINCT terminal_city) AS n_cities_parity, count(DISTINCT city) AS n_cities
FROM located LEFT JOIN parity_versions ON terminal_id = terminal
WHERE card_num IS NOT NULL
GROUP BY card_num
HAVING n_cities_parity > 1 OR n_cities > 1
