WITH ledger AS (
    SELECT voter_id, receipt_ts, district_code,
           upper(trim(COLUMNS(['election_name', 'ballot_status', 'ongoing', 'locality_name']), ' '))
    FROM ballots
),
people AS (
    SELECT voter_id, voter_file_id, support_score, upper(trim(COLUMNS(['likely_party', 'county_name']), ' '))
    FROM voters
),
offices AS (
    SELECT upper(trim(COLUMNS(*), ' ')) FROM locality_map
),
best AS (
    SELECT *, list_position(['MARKED', 'PRE-PROCESSED', 'ON MACHINE', 'UNMARKED'], ballot_status) AS priority
    FROM ledger
    WHERE ballot_status NOT IN ('DELETED', 'NOT ISSUED')
      AND election_name = (
          SELECT election_name FROM ledger WHERE election_name IS NOT NULL
          ORDER BY receipt_ts DESC NULLS LAST, election_name LIMIT 1
      )
    QUALIFY row_number() OVER (
        PARTITION BY voter_id
        ORDER BY priority NULLS LAST, receipt_ts DESC NULLS LAST, ballot_status, ongoing NULLS LAST,
                 district_code NULLS LAST, locality_name NULLS LAST
    ) = 1
),
enriched AS (
    SELECT coalesce(people.county_name, offices.county_name) AS CountyName, voter_file_id,
           CASE
               WHEN likely_party IN ('SD', 'LD') THEN 'Dem'
               WHEN likely_party IN ('SR', 'LR') THEN 'Rep'
               WHEN likely_party IN ('ND', 'U', 'I') AND NOT isnan(support_score)
                   THEN if(support_score >= 50, 'Dem', 'Rep')
           END AS lean,
           ['Mail', 'Mail', 'InPerson'][priority] AS method,
           method IS NOT NULL AND receipt_ts IS NOT NULL AS returned,
           receipt_ts IS NULL AND ongoing = 'TRUE' AS outstanding
    FROM best
    LEFT JOIN people USING (voter_id)
    LEFT JOIN offices USING (locality_name)
)
SELECT CountyName,
       count(voter_file_id) AS TotalMatchedVoters,
       count(*) FILTER (returned AND lean = 'Dem') AS DemVotedCount,
       count(*) FILTER (returned AND lean = 'Rep') AS RepVotedCount,
       count(*) FILTER (returned AND lean IS NULL) AS UnknownVotedCount,
       count(*) FILTER (method = 'InPerson') AS InPersonCount,
       count(*) FILTER (method = 'Mail') AS MailCount,
       count(*) FILTER (method = 'InPerson' AND lean = 'Dem') AS InPersonDem,
       count(*) FILTER (method = 'InPerson' AND lean = 'Rep') AS InPersonRep,
       count(*) FILTER (method = 'Mail' AND lean = 'Dem') AS MailDem,
       count(*) FILTER (method = 'Mail' AND lean = 'Rep') AS MailRep,
       count(*) FILTER (outstanding AND lean = 'Dem') AS DemOutCount,
       count(*) FILTER (outstanding AND lean = 'Rep') AS RepOutCount,
       count(*) FILTER (outstanding AND lean IS NULL) AS UnknownOutCount,
       count(*) FILTER (returned) AS VotedCount,
       count(*) FILTER (outstanding) AS OutCount
FROM enriched
WHERE CountyName IS NOT NULL
GROUP BY ALL
