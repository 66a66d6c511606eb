-- One row per snapshot and non-null terminal id: the least of its rows.
SELECT * FROM terminal_snapshots
WHERE terminal_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY batch_date, terminal_id
    ORDER BY terminal_type NULLS FIRST, terminal_city NULLS FIRST, terminal_address NULLS FIRST) = 1
