-- Cards that visit more than one city.
-- uses: cities_per_card
SELECT * FROM cities_per_card WHERE n_cities > 1
