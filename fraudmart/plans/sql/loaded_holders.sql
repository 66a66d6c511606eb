-- Each loaded card with its account and client; the parents of a loaded card are loaded too.
-- uses: holders, card_keys
SELECT * FROM holders WHERE card_num IN (SELECT dim_key FROM card_keys WHERE status = 'loaded')
