-- uses: live_ballots
SELECT voter_id, election_name, ballot_status, receipt_ts, ongoing, locality_name, precinct_name, district_code,
       returned, count(*) OVER (PARTITION BY election_name, voter_id) AS live_rows
FROM live_ballots
QUALIFY standing = 1
