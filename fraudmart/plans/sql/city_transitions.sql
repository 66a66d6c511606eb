-- Moves of cards between each ordered pair of cities.
-- uses: card_sequence
SELECT previous_city AS from_city, city AS to_city, count(*) AS n_moves, count(DISTINCT card_num) AS n_cards,
       count(*) FILTER (gap_seconds < 3600) AS quick_moves,
       list_sort(list(gap_seconds))[(count(*) + 1) // 2] AS median_gap_seconds
FROM card_sequence WHERE city != previous_city GROUP BY previous_city, city
