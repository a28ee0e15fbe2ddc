-- uses: precinct_turnout, district_turnout
SELECT CD, (row_number() OVER most_first)::INTEGER AS position, CountyName, PrecinctName,
       p.OutCount, p.DemOutCount, p.RepOutCount, p.UnknownOutCount,
       sum(p.OutCount) OVER most_first / d.OutCount AS cumulative_share
FROM precinct_turnout p
JOIN district_turnout d USING (CD)
WHERE Target AND CountyName IS NOT NULL AND PrecinctName IS NOT NULL AND p.OutCount > 0
WINDOW most_first AS (PARTITION BY CD ORDER BY p.OutCount DESC, CountyName, PrecinctName)
QUALIFY row_number() OVER most_first <= 20
