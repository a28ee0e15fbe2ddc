-- uses: enriched_ballots
SELECT *, CASE WHEN rate IS NOT NULL
               THEN rank() OVER (PARTITION BY county_name ORDER BY rate DESC NULLS LAST) END AS county_rank
FROM (
    SELECT county_name, precinct_name, count(*) FILTER (on_file) AS registered, count(*) FILTER (returned) AS voted,
           voted / nullif(registered, 0) AS rate
    FROM (
        SELECT county_name, precinct_name, true AS on_file, false AS returned FROM voters
        UNION ALL
        SELECT county_name, precinct_name, false, returned FROM enriched_ballots
    )
    GROUP BY county_name, precinct_name
)
