-- The corrected terminal history: one version per difference between snapshots.
-- uses: snapshot_diff
SELECT terminal_id,
       if(change_type = 'deleted', old_type, new_type) AS terminal_type,
       if(change_type = 'deleted', old_city, new_city) AS terminal_city,
       if(change_type = 'deleted', old_address, new_address) AS terminal_address,
       batch_date::TIMESTAMP AS start_dttm,
       coalesce(lead(batch_date::TIMESTAMP) OVER (PARTITION BY terminal_id ORDER BY batch_date),
                TIMESTAMP '2999-12-31 23:59:59') AS end_dttm,
       (change_type = 'deleted')::INTEGER AS deleted_flg
FROM snapshot_diff
