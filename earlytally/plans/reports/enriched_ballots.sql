-- uses: all_enriched_ballots, active_election
SELECT voter_id, voter_file_id, county_name, precinct_name, district_code,
       receipt_ts, lean, method, returned, outstanding
FROM all_enriched_ballots
JOIN active_election USING (election_name)
