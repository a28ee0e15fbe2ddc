-- uses: all_precinct_turnout
SELECT election_name,
       coalesce(sum(COLUMNS(* EXCLUDE (election_name, CountyName, PrecinctName, CD))), 0)::BIGINT,
       count(DISTINCT CountyName) AS CountyCount,
       count(VotedCount) AS PrecinctCount
FROM (SELECT DISTINCT election_name FROM ballots WHERE election_name IS NOT NULL)
LEFT JOIN all_precinct_turnout USING (election_name)
GROUP BY election_name
