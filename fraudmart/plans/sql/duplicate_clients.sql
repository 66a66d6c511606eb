-- Clients born on one day whose names are at most two edits apart. levenshtein counts bytes, so the
-- letters of each pair of names are first mapped to single-byte characters.
-- uses: unique_clients
WITH people AS (
    SELECT client_id, passport_num, date_of_birth, lower(concat_ws(' ', last_name, first_name, patronymic)) AS name
    FROM unique_clients WHERE name != ''
), pairs AS (
    SELECT a.client_id AS client_a, b.client_id AS client_b,
           coalesce(a.passport_num = b.passport_num, false) AS same_passport,
           string_split(a.name, '') AS letters_a, string_split(b.name, '') AS letters_b,
           list_distinct(letters_a || letters_b) AS alphabet
    FROM people a JOIN people b ON a.date_of_birth = b.date_of_birth AND a.client_id < b.client_id
)
SELECT * FROM (
    SELECT client_a, client_b,
           levenshtein(array_to_string([chr(list_position(alphabet, x)) FOR x IN letters_a], ''),
                       array_to_string([chr(list_position(alphabet, x)) FOR x IN letters_b], ''))::INTEGER AS distance,
           same_passport
    FROM pairs
) WHERE distance <= 2
