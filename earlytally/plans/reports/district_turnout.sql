-- uses: precinct_turnout
SELECT CD, sum(COLUMNS(* EXCLUDE (CountyName, PrecinctName, CD)))::BIGINT,
       count(DISTINCT CountyName) FILTER (VotedCount + OutCount > 0) AS CountyCount,
       CD IN ('01', '02', '05') AS Target
FROM precinct_turnout
WHERE CD IS NOT NULL
GROUP BY CD
