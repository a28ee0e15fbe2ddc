-- uses: county_turnout, district_turnout, district_county_turnout, statewide_summary, daily_trend, cohort_comparison
SELECT output, records::BIGINT AS records, if(output = 'metadata', NULL, coalesce(total, 0))::BIGINT AS returned
FROM (
    SELECT 'precincts' AS output, count(*) AS records, sum(VotedCount) AS total FROM precinct_turnout
    UNION ALL SELECT 'counties', count(*), sum(VotedCount) FROM county_turnout
    UNION ALL SELECT 'cds', count(*) + (SELECT count(*) FROM district_county_turnout), sum(VotedCount)
              FROM district_turnout
    UNION ALL SELECT 'summary', 1, VotedCount FROM statewide_summary
    UNION ALL SELECT 'daily', count(*), sum(TotalReturned) FROM daily_trend
    UNION ALL SELECT 'metadata', 1, NULL
    UNION ALL SELECT 'race', 5, White + Black + Hispanic + API + Other + Unmatched
              FROM cohort_comparison WHERE cohort = 'NOW' AND scope = 'statewide'
)
