-- Null and repeated keys.
SELECT * FROM (
    SELECT 'bank_clients' AS table_name, NULL::DATE AS batch_date, client_id AS key_value, count(*) AS n_rows,
           count(DISTINCT t) AS n_variants
    FROM bank_clients t GROUP BY client_id
    UNION ALL SELECT 'bank_accounts', NULL, account, count(*), count(DISTINCT t) FROM bank_accounts t GROUP BY account
    UNION ALL SELECT 'bank_cards', NULL, card_num, count(*), count(DISTINCT t) FROM bank_cards t GROUP BY card_num
    UNION ALL SELECT 'terminal_snapshots', batch_date, terminal_id, count(*), count(DISTINCT t)
              FROM terminal_snapshots t GROUP BY batch_date, terminal_id
) WHERE key_value IS NULL OR n_rows > 1
