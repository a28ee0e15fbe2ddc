-- uses: live_ballots, active_election
-- The best ballots as they stood on the morning of the report.
SELECT *
FROM live_ballots
JOIN active_election USING (election_name)
WHERE loaded_ts < TIMESTAMP '2026-10-21'
QUALIFY standing = min(standing) OVER (PARTITION BY voter_id)
