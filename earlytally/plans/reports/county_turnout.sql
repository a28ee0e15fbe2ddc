-- uses: precinct_turnout
SELECT CountyName, sum(COLUMNS(* EXCLUDE (CountyName, PrecinctName, CD)))::BIGINT
FROM precinct_turnout
WHERE CountyName IS NOT NULL
GROUP BY CountyName
