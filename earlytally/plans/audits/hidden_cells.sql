-- uses: precinct_turnout, district_county_turnout
SELECT CD, CountyName, sum(VotedCount + OutCount)::BIGINT AS ballots
FROM precinct_turnout
ANTI JOIN district_county_turnout USING (CD, CountyName)
GROUP BY ALL
HAVING sum(VotedCount + OutCount) > 0
