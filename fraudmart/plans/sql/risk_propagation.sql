-- Ten iterations of personalised PageRank from the cards with confirmed fraud.
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest(['c' || card_num, 't' || terminal]) AS a, unnest(['t' || terminal, 'c' || card_num]) AS b
    FROM card_transactions WHERE card_num IS NOT NULL AND terminal IS NOT NULL
), nodes AS (
    SELECT a AS node, count(*) AS degree,
           coalesce(a IN (SELECT 'c' || card_num FROM card_transactions JOIN fraud_reviews USING (transaction_id)
                          WHERE is_fraud), false)::DOUBLE AS base
    FROM links GROUP BY a
), scores AS (
    SELECT 0 AS step, node, degree, base AS score FROM nodes
    UNION ALL
    SELECT step + 1, n.node, n.degree, 0.15 * n.base + 0.85 * sum(s.score / s.degree)
    FROM scores s JOIN links ON a = s.node JOIN nodes n ON n.node = b
    WHERE step < 10
    GROUP BY step, n.node, n.degree, n.base
)
SELECT if(node[1] = 'c', 'card', 'terminal') AS node_type, node[2:] AS node_id, score FROM scores WHERE step = 10
