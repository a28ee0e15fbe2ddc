-- uses: active_best_ballots
SELECT * EXCLUDE (draws), stratum_size / draws AS weight
FROM (
    SELECT voter_id, locality_name, method, sha256('audit-1:' || voter_id) AS ticket,
           count(*) OVER (PARTITION BY locality_name, method) AS stratum_size,
           least(stratum_size, greatest(3, ceil(stratum_size / 50))) AS draws
    FROM active_best_ballots
    WHERE returned AND voter_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY locality_name, method ORDER BY ticket) <= draws
