-- uses: active_election
SELECT *,
       DATE '2026-10-20' AS as_of,
       prior_election_day - CAST(election_day - as_of + 1 AS INTEGER) AS same_day_cutoff
FROM election_cycles
JOIN active_election USING (election_name)
