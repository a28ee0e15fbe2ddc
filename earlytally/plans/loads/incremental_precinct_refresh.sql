-- uses: live_ballots, active_election, classified_voters
WITH best AS (
    SELECT *
    FROM (SELECT *, unnest(['before', 'after']) AS side FROM live_ballots JOIN active_election USING (election_name))
    WHERE side = 'after' OR loaded_ts < TIMESTAMP '2026-10-20'
    QUALIFY standing = min(standing) OVER (PARTITION BY side, voter_id)
),
enriched AS (
    SELECT side, coalesce(v.county_name, m.county_name) AS CountyName,
           coalesce(v.precinct_name, b.precinct_name) AS PrecinctName,
           b.district_code AS CD, voter_file_id, coalesce(lean, 'Unknown') AS lean, method, returned, outstanding
    FROM best b
    LEFT JOIN classified_voters v USING (voter_id)
    LEFT JOIN locality_map m USING (locality_name)
),
reports AS (
    SELECT side, CountyName, PrecinctName, CD,
           count(*) FILTER (returned) AS voted, count(*) FILTER (outstanding) AS still_out,
           {'matched': count(voter_file_id),
            'voted': list_sort(list(lean) FILTER (returned)),
            'out': list_sort(list(lean) FILTER (outstanding)),
            'methods': list_sort(list(method || lean) FILTER (method IS NOT NULL))}::VARCHAR AS measures
    FROM enriched
    GROUP BY ALL
)
SELECT CountyName, PrecinctName, CD,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'after' THEN 'added' ELSE 'removed' END AS change,
       max(if(side = 'before', voted, 0)) AS voted_before, max(if(side = 'after', voted, 0)) AS voted_after,
       max(if(side = 'before', still_out, 0)) AS out_before, max(if(side = 'after', still_out, 0)) AS out_after
FROM reports
GROUP BY CountyName, PrecinctName, CD
HAVING count(*) = count(DISTINCT measures)
