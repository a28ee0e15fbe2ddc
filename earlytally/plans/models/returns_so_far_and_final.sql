-- uses: first_best_ballots, active_best_ballots, district_readings
SELECT district, count(*) FILTER (early) AS so_far, count(*) FILTER (NOT early) AS actual
FROM (SELECT *, true AS early FROM first_best_ballots UNION ALL SELECT *, false FROM active_best_ballots)
JOIN district_readings USING (district_code)
WHERE returned
GROUP BY district
HAVING actual > 0
