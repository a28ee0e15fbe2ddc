-- uses: precinct_turnout, county_turnout, district_turnout, district_county_turnout
WITH listed AS (
    SELECT 'precinct_search' AS table_name, CountyName AS scope, * FROM precinct_turnout
    WHERE CountyName IS NOT NULL AND contains(lower(PrecinctName), 'hall')
    UNION ALL BY NAME SELECT 'counties' AS table_name, * FROM county_turnout
    UNION ALL BY NAME SELECT 'districts' AS table_name, * EXCLUDE (CountyCount, Target) FROM district_turnout
    UNION ALL BY NAME SELECT 'district_counties' AS table_name, CD AS scope, * FROM district_county_turnout
), tables AS (
    SELECT unnest(['counties', 'districts']) AS table_name, NULL::VARCHAR AS scope
    UNION ALL SELECT 'district_counties', CD FROM district_turnout
    UNION ALL SELECT 'precinct_search', CountyName FROM county_turnout
)
SELECT table_name, scope,
       row_number() OVER (
           PARTITION BY table_name, scope ORDER BY CountyName NULLS FIRST, PrecinctName NULLS FIRST, CD NULLS FIRST
       ) AS position,
       * EXCLUDE (table_name, scope)
FROM listed
UNION ALL BY NAME
SELECT table_name, scope, 0 AS position,
       coalesce(sum(COLUMNS(* EXCLUDE (table_name, scope, CountyName, PrecinctName, CD))), 0)::BIGINT AS "\0"
FROM (FROM listed UNION ALL BY NAME FROM tables)
GROUP BY table_name, scope
