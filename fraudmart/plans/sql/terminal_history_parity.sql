-- The parity terminal history with its bounds as text.
-- uses: parity_versions
SELECT * REPLACE (start_dttm::VARCHAR AS start_dttm, end_dttm::VARCHAR AS end_dttm) FROM parity_versions
