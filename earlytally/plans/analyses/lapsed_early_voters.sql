-- uses: electorate, early_voters
SELECT county_name, precinct_name, lean,
       count(*) FILTER (voted_then AND voted_now) AS kept,
       count(*) FILTER (voted_then AND NOT voted_now) AS lapsed,
       count(*) FILTER (voted_now AND NOT voted_then) AS gained,
       count(*) FILTER (voted_then AND NOT voted_now AND outstanding) AS lapsed_outstanding
FROM (
    SELECT *, voted AND receipt_ts < TIMESTAMP '2026-10-20' AS voted_now,
           EXISTS (FROM early_voters s WHERE cohort = 'SAME' AND s.voter_id = e.voter_id) AS voted_then
    FROM electorate e
)
WHERE voted_then OR voted_now
GROUP BY ALL
