-- Clients who can reach each other through shared passports or phones.
WITH RECURSIVE links AS (
    SELECT a.client_id AS a, b.client_id AS b FROM bank_clients a JOIN bank_clients b USING (passport_num)
    WHERE passport_num != ''
    UNION
    SELECT a.client_id, b.client_id FROM bank_clients a JOIN bank_clients b USING (phone) WHERE phone != ''
), reach AS (
    SELECT a, b FROM links WHERE a != b
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b WHERE links.b IS NOT NULL
)
SELECT a AS client_id, min(b) AS cluster_id, count(*) AS cluster_size,
       bool_or(EXISTS (SELECT 1 FROM bank_clients JOIN passport_blacklist USING (passport_num) WHERE client_id = b))
           AS blacklisted
FROM reach GROUP BY a
