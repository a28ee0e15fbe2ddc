-- uses: precinct_turnout
SELECT *
FROM (
    SELECT CD, CountyName, sum(COLUMNS(* EXCLUDE (CountyName, PrecinctName, CD)))::BIGINT
    FROM precinct_turnout
    GROUP BY CD, CountyName
)
WHERE CD IS NOT NULL AND CountyName IS NOT NULL AND VotedCount + OutCount >= 10
