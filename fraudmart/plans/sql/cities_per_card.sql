-- The number of cities that each card visits.
-- uses: card_visits
SELECT card_num, count(DISTINCT city) AS n_cities FROM card_visits GROUP BY card_num
