-- uses: live_ballots, classified_voters
SELECT b.election_name, b.voter_id, v.voter_file_id,
       coalesce(v.county_name, m.county_name) AS county_name,
       coalesce(v.precinct_name, b.precinct_name) AS precinct_name,
       b.district_code, b.receipt_ts, coalesce(v.lean, 'Unknown') AS lean, b.method, b.returned, b.outstanding,
       v.likely_party, v.support_score
FROM live_ballots b
LEFT JOIN classified_voters v ON v.voter_id = b.voter_id
LEFT JOIN locality_map m ON m.locality_name = b.locality_name
WHERE b.standing = 1
