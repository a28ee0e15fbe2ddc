-- uses: active_best_ballots
SELECT voter_id, voter_id % 5 = 0 AS holdout, returned AND method = 'Mail' AS came_back
FROM active_best_ballots
SEMI JOIN (FROM ballots WHERE ballot_status = 'Issued' AND voter_id <> 0) USING (election_name, voter_id)
