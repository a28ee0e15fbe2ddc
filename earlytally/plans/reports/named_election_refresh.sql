-- uses: all_precinct_turnout, all_daily_trends
WITH cycle AS (FROM election_cycles ORDER BY election_day, election_name LIMIT 1),
precincts AS (FROM all_precinct_turnout SEMI JOIN cycle USING (election_name)),
cells AS (
    SELECT CD, CountyName FROM precincts WHERE CD IS NOT NULL AND CountyName IS NOT NULL
    GROUP BY ALL HAVING sum(VotedCount + OutCount) >= 10
),
contents AS (
    SELECT 'precincts' AS output, count(*) AS records, sum(VotedCount) AS total FROM precincts
    UNION ALL SELECT 'counties', count(DISTINCT CountyName), sum(VotedCount) FROM precincts WHERE CountyName IS NOT NULL
    UNION ALL SELECT 'cds', count(DISTINCT CD) + (SELECT count(*) FROM cells), sum(VotedCount)
              FROM precincts WHERE CD IS NOT NULL
    UNION ALL SELECT 'summary', 1, sum(VotedCount) FROM precincts
    UNION ALL SELECT 'daily', count(*), sum(TotalReturned) FROM all_daily_trends SEMI JOIN cycle USING (election_name)
    UNION ALL SELECT 'metadata', 1, NULL
    UNION ALL SELECT 'race', 5, count(*)
              FROM live_ballots SEMI JOIN cycle USING (election_name) LEFT JOIN voters USING (voter_id)
              WHERE standing = 1 AND returned
)
SELECT output, if(skipped, 'skipped', 'written') AS status,
       if(skipped, NULL, records)::BIGINT AS records,
       if(skipped OR output = 'metadata', NULL, coalesce(total, 0))::BIGINT AS returned,
       (SELECT coalesce(label, 'Early Vote Report') FROM cycle) AS election_label
FROM (SELECT *, output = 'race' AND (SELECT baseline_key IS NULL FROM cycle) AS skipped FROM contents)
