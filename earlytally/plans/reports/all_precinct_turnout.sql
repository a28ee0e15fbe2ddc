-- uses: all_enriched_ballots
SELECT election_name, county_name AS CountyName, precinct_name AS PrecinctName, district_code AS CD,
       count(voter_file_id) AS TotalMatchedVoters,
       count(*) FILTER (returned AND lean = 'Dem') AS DemVotedCount,
       count(*) FILTER (returned AND lean = 'Rep') AS RepVotedCount,
       count(*) FILTER (returned AND lean = 'Unknown') AS UnknownVotedCount,
       count(*) FILTER (method = 'InPerson') AS InPersonCount,
       count(*) FILTER (method = 'Mail') AS MailCount,
       count(*) FILTER (method = 'InPerson' AND lean = 'Dem') AS InPersonDem,
       count(*) FILTER (method = 'InPerson' AND lean = 'Rep') AS InPersonRep,
       count(*) FILTER (method = 'Mail' AND lean = 'Dem') AS MailDem,
       count(*) FILTER (method = 'Mail' AND lean = 'Rep') AS MailRep,
       count(*) FILTER (outstanding AND lean = 'Dem') AS DemOutCount,
       count(*) FILTER (outstanding AND lean = 'Rep') AS RepOutCount,
       count(*) FILTER (outstanding AND lean = 'Unknown') AS UnknownOutCount,
       count(*) FILTER (returned) AS VotedCount,
       count(*) FILTER (outstanding) AS OutCount
FROM all_enriched_ballots
GROUP BY ALL
