-- uses: precinct_turnout
SELECT CASE grouping(CD, CountyName, PrecinctName)
           WHEN 7 THEN 'state' WHEN 3 THEN 'district' WHEN 5 THEN 'county' WHEN 1 THEN 'district_county' ELSE 'precinct'
       END AS level,
       CD, CountyName, PrecinctName,
       coalesce(sum(COLUMNS(* EXCLUDE (CountyName, PrecinctName, CD))), 0)::BIGINT
FROM precinct_turnout
GROUP BY GROUPING SETS ((), (CD), (CountyName), (CD, CountyName), (CountyName, PrecinctName))
