WITH winners AS (
    SELECT * FROM voter_updates
    WHERE voter_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY changed_ts DESC, change_id DESC) = 1
)
SELECT * FROM voters ANTI JOIN winners USING (voter_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_ts, change_type) FROM winners WHERE change_type = 'upsert'
