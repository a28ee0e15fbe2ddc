-- uses: active_best_ballots, district_readings
WITH placed AS (
    SELECT * FROM active_best_ballots LEFT JOIN district_readings USING (district_code)
    WHERE locality_name <> '' AND precinct_name <> ''
),
homes AS (
    SELECT locality_name, precinct_name, district AS home_district, count(*) AS home_ballots
    FROM placed
    WHERE district IS NOT NULL
    GROUP BY locality_name, precinct_name, district
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY locality_name, precinct_name)
)
SELECT voter_id, locality_name, precinct_name, district_code, home_district, home_ballots
FROM placed
JOIN homes USING (locality_name, precinct_name)
WHERE district IS DISTINCT FROM home_district
