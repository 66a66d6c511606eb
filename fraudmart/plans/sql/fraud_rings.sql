-- Cards that can reach each other through the terminals of their rejection bursts.
-- uses: after_bursts
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest(['c' || card_num, 't' || terminal]) AS a, unnest(['t' || terminal, 'c' || card_num]) AS b
    FROM after_bursts WHERE terminal IS NOT NULL
), reach AS (
    SELECT a, b FROM links WHERE a[1] = 'c'
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a[2:] AS card_num, min(b[2:]) FILTER (b[1] = 'c') AS ring_id,
       count(*) FILTER (b[1] = 'c') AS n_cards, count(*) FILTER (b[1] = 't') AS n_terminals
FROM reach GROUP BY a
