-- uses: live_ballots, classified_voters
-- The daily series of every election with settings.
SELECT election_name, strftime(day, '%Y-%m-%d') AS ReturnDate, dayname(day) AS DayOfWeek,
       * EXCLUDE (election_name, day),
       (sum(COLUMNS('(.*Total.*)')) OVER so_far)::BIGINT AS "Cum\1",
       (sum(COLUMNS('(.*(?:Dem|Rep|Unknown))$')) OVER so_far)::BIGINT AS "Cum\1"
FROM (
    SELECT election_name, greatest(receipt_ts::DATE, cycle_start) AS day,
           count(*) AS TotalReturned,
           count(*) FILTER (method = 'InPerson') AS InPersonTotal,
           count(*) FILTER (method = 'InPerson' AND lean = 'Dem') AS InPersonDem,
           count(*) FILTER (method = 'InPerson' AND lean = 'Rep') AS InPersonRep,
           count(*) FILTER (method = 'InPerson' AND coalesce(lean, 'Unknown') = 'Unknown') AS InPersonUnknown,
           count(*) FILTER (method = 'Mail') AS MailTotal,
           count(*) FILTER (method = 'Mail' AND lean = 'Dem') AS MailDem,
           count(*) FILTER (method = 'Mail' AND lean = 'Rep') AS MailRep,
           count(*) FILTER (method = 'Mail' AND coalesce(lean, 'Unknown') = 'Unknown') AS MailUnknown
    FROM live_ballots
    JOIN election_cycles USING (election_name)
    LEFT JOIN classified_voters USING (voter_id)
    WHERE standing = 1 AND returned AND receipt_ts < TIMESTAMP '2026-10-20'
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY election_name ORDER BY day)
