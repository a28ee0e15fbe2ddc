-- uses: live_ballots, active_election
WITH fates AS (
    SELECT CASE
               WHEN election_name IS NULL THEN 'no_election'
               WHEN election_name <> (SELECT election_name FROM active_election) THEN 'other_election'
               WHEN coalesce(ballot_status, 'Deleted') IN ('Deleted', 'Not Issued') THEN 'not_live'
           END AS fate
    FROM ballots
    UNION ALL
    SELECT CASE WHEN standing > 1 THEN 'superseded' WHEN returned THEN 'returned'
                WHEN outstanding THEN 'outstanding' ELSE 'neither' END
    FROM live_ballots
    JOIN active_election USING (election_name)
)
SELECT listed.fate, count(fates.fate) AS ledger_rows
FROM unnest(['no_election', 'other_election', 'not_live', 'superseded', 'returned', 'outstanding', 'neither'])
    listed(fate)
LEFT JOIN fates ON fates.fate = listed.fate
GROUP BY ALL
