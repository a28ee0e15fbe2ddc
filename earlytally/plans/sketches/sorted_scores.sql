-- uses: electorate
SELECT county_name, voted, list(support_score ORDER BY support_score) AS scores
FROM electorate
WHERE support_score BETWEEN 0 AND 100
GROUP BY ALL
