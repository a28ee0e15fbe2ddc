-- uses: precinct_turnout, county_turnout
SELECT 'precinct' AS level, CountyName, PrecinctName, CD, VotedCount, OutCount
FROM precinct_turnout
WHERE contains(lower(PrecinctName), 'mill')
UNION ALL
SELECT 'county', CountyName, NULL, NULL, VotedCount, OutCount
FROM county_turnout
WHERE contains(lower(CountyName), 'mill')
