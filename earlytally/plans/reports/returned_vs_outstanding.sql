-- uses: statewide_summary, county_turnout
SELECT level, CountyName,
       unnest(['Dem', 'Rep', 'Unknown']) AS lean,
       unnest([DemVotedCount, RepVotedCount, UnknownVotedCount]) AS returned,
       unnest([DemOutCount, RepOutCount, UnknownOutCount]) AS outstanding
FROM (
    SELECT 'county' AS level, * FROM county_turnout
    UNION ALL BY NAME
    SELECT 'state' AS level, * FROM statewide_summary
)
