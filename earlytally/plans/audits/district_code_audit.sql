-- uses: district_readings
SELECT source, district_code, district, count(*) AS row_count
FROM (
    SELECT 'ballots' AS source, district_code FROM ballots
    UNION ALL SELECT 'voters', district_code FROM voters
    UNION ALL SELECT 'prior_ballots', district_code FROM prior_ballots
    UNION ALL SELECT 'baseline_turnout', district_code FROM baseline_turnout
)
LEFT JOIN district_readings USING (district_code)
GROUP BY ALL
