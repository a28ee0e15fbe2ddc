-- uses: active_best_ballots, voter_profiles
WITH people AS (
    SELECT unnest(['statewide', district]) AS scope, race, returned,
           EXISTS (
               FROM ballots
               WHERE (election_name, voter_id) = (b.election_name, b.voter_id)
                 AND ballot_status IN ('Unmarked', 'Needs Cure', 'Provisional', 'Undeliverable', 'Late')
           ) AS had_problem
    FROM active_best_ballots b
    JOIN voter_profiles USING (voter_id)
    WHERE voter_id <> 0
)
SELECT scope, race, count(*) AS voters, count(*) FILTER (had_problem) AS with_problem,
       count(*) FILTER (had_problem AND returned) AS resolved,
       with_problem / count(*) AS problem_rate, resolved / nullif(with_problem, 0) AS resolved_share
FROM people
WHERE scope IS NOT NULL
GROUP BY scope, race
