-- uses: precinct_turnout
SELECT coalesce(sum(COLUMNS(* EXCLUDE (CountyName, PrecinctName, CD))), 0)::BIGINT,
       count(DISTINCT CountyName) AS CountyCount,
       count(*) AS PrecinctCount
FROM precinct_turnout
