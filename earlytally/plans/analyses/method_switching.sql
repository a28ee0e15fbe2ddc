-- uses: active_best_ballots, prior_best_ballots, voter_profiles
SELECT *, people / sum(people) OVER (PARTITION BY lean, prior_method) AS share
FROM (
    SELECT coalesce(lean, 'Unknown') AS lean, coalesce(p.method, 'None') AS prior_method,
           coalesce(c.method, 'None') AS current_method, count(*) AS people
    FROM (FROM active_best_ballots WHERE returned) c
    FULL JOIN (FROM prior_best_ballots WHERE returned) p USING (voter_id)
    LEFT JOIN voter_profiles USING (voter_id)
    WHERE voter_id <> 0
    GROUP BY ALL
)
