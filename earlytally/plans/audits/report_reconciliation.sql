-- uses: county_turnout, district_turnout, district_county_turnout, statewide_summary, daily_trend, cohort_members
SELECT report, (SELECT VotedCount FROM statewide_summary) AS expected, coalesce(total, 0)::BIGINT AS found,
       found - (SELECT VotedCount FROM statewide_summary) AS gap
FROM (
    SELECT 'precincts' AS report, sum(VotedCount) AS total FROM precinct_turnout
    UNION ALL SELECT 'counties', sum(VotedCount) FROM county_turnout
    UNION ALL SELECT 'districts', sum(VotedCount) FROM district_turnout
    UNION ALL SELECT 'district_counties', sum(VotedCount) FROM district_county_turnout
    UNION ALL SELECT 'methods', InPersonCount + MailCount FROM statewide_summary
    UNION ALL SELECT 'daily', sum(TotalReturned) FROM daily_trend
    UNION ALL SELECT 'cohort', count(*) FROM cohort_members WHERE cohort = 'NOW'
)
