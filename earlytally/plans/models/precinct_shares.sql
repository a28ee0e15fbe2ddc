-- uses: electorate
SELECT county_name, precinct_name, count(*) AS registered, avg((lean = 'Dem')::INTEGER) AS dem_share,
       avg(voted::INTEGER) AS turnout_rate, avg((voted AND method = 'Mail')::INTEGER) AS mail_rate
FROM electorate
WHERE county_name IS NOT NULL AND precinct_name IS NOT NULL
GROUP BY ALL
HAVING registered >= 10
