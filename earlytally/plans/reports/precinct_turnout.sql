-- uses: all_precinct_turnout, active_election
SELECT * EXCLUDE (election_name)
FROM all_precinct_turnout
WHERE election_name = (SELECT election_name FROM active_election)
