-- uses: live_ballots
SELECT voter_id, election_name, ballot_status, receipt_ts, ongoing, locality_name, precinct_name, district_code,
       min(loaded_ts) OVER voter AS first_loaded_ts, max(loaded_ts) OVER voter AS last_loaded_ts
FROM live_ballots
WINDOW voter AS (PARTITION BY election_name, voter_id)
QUALIFY standing = 1
