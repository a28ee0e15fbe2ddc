-- uses: active_best_ballots
SELECT voter_id, election_name, ballot_status, receipt_ts, ongoing, locality_name, precinct_name, district_code,
       status_priority, returned
FROM active_best_ballots
