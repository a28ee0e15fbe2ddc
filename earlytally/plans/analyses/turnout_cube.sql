-- uses: electorate
SELECT grouping(county_name, district, lean, race)::INTEGER AS totaled, county_name, district, lean, race,
       count(*) AS registered, count(*) FILTER (e.voted) AS voted, avg(e.voted::INTEGER) AS rate
FROM electorate e
GROUP BY CUBE (county_name, district, lean, race)
HAVING count(*) > 0
