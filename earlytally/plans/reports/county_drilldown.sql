-- uses: precinct_turnout, county_turnout
SELECT CountyName,
       row_number() OVER (PARTITION BY CountyName ORDER BY PrecinctName NULLS FIRST, CD NULLS FIRST) AS position,
       false AS is_total,
       * EXCLUDE (CountyName)
FROM precinct_turnout
WHERE CountyName IS NOT NULL
UNION ALL BY NAME
SELECT 0 AS position, true AS is_total, * FROM county_turnout
