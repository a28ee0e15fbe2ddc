-- uses: all_daily_trends, active_election
SELECT * EXCLUDE (election_name)
FROM all_daily_trends
WHERE election_name = (SELECT election_name FROM active_election)
