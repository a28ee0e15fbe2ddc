SELECT election_name
FROM ballots
WHERE election_name IS NOT NULL
ORDER BY receipt_ts DESC NULLS LAST, election_name
LIMIT 1
