-- uses: live_ballots
SELECT if(grouping(locality_name) = 1, 'election', 'locality') AS level, election_name, locality_name,
       count(*) AS live_rows, count(DISTINCT voter_id) AS voters
FROM live_ballots
WHERE voter_id IS NOT NULL
GROUP BY election_name, ROLLUP (locality_name)
