-- uses: active_best_ballots, voter_profiles, district_readings
SELECT d.district, method, count(*) AS returned, count(support_score) AS scored,
       coalesce(sum(support_score / 100), 0) AS expected_dem, avg(support_score / 100) AS dem_share
FROM active_best_ballots b
LEFT JOIN district_readings d USING (district_code)
LEFT JOIN voter_profiles p ON p.voter_id = b.voter_id AND support_score BETWEEN 0 AND 100
WHERE b.returned
GROUP BY ALL
