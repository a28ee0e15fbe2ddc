-- uses: voter_profiles, active_best_ballots
SELECT p.*, coalesce(b.returned, false) AS voted, b.method, b.receipt_ts, b.outstanding
FROM voter_profiles p
LEFT JOIN active_best_ballots b USING (voter_id)
