-- uses: electorate
SELECT county_name, decile::INTEGER AS decile, count(*) AS registered,
       min(support_score) AS min_score, max(support_score) AS max_score,
       count(*) FILTER (e.voted) AS voted, avg(e.voted::INTEGER) AS rate
FROM (
    SELECT *,
           10 * (row_number() OVER (county ORDER BY support_score, voter_id) - 1) // count(*) OVER county + 1 AS decile
    FROM electorate
    WHERE county_name IS NOT NULL AND support_score BETWEEN 0 AND 100
    WINDOW county AS (PARTITION BY county_name)
) e
GROUP BY ALL
