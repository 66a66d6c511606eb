-- The stored list holds the cards to block.
-- uses: cards_to_block
SELECT * FROM cards_to_block
