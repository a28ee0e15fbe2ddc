-- uses: active_best_ballots
SELECT *, ballots * (copies - 1) AS extra_rows
FROM (
    SELECT 'voters' AS source, voter_id::VARCHAR AS key_value, count(*) AS copies, count(DISTINCT v) AS variants,
           (SELECT count(*) FROM active_best_ballots b WHERE b.voter_id = v.voter_id) AS ballots
    FROM voters v
    GROUP BY voter_id
    UNION ALL
    SELECT 'locality_map', locality_name, count(*), count(DISTINCT m),
           (SELECT count(*) FROM active_best_ballots b WHERE b.locality_name = m.locality_name)
    FROM locality_map m
    GROUP BY locality_name
)
WHERE key_value IS NOT NULL AND copies > 1
