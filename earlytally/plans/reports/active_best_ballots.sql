-- uses: live_ballots, active_election
SELECT *
FROM live_ballots
JOIN active_election USING (election_name)
WHERE standing = 1
