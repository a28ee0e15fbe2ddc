-- uses: all_enriched_ballots, active_election
WITH swept AS (
    SELECT district_code AS CD, returned, threshold,
           if(likely_party IN ('nd', 'U', 'I') AND lean <> 'Unknown',
              if(support_score >= threshold, 'Dem', 'Rep'), lean) AS lean
    FROM (
        SELECT *, unnest(range(0, 101, 5))::INTEGER AS threshold
        FROM all_enriched_ballots
        JOIN active_election USING (election_name)
    )
    WHERE district_code IS NOT NULL
)
SELECT CD, threshold,
       count(*) FILTER (returned AND lean = 'Dem') AS DemVotedCount,
       count(*) FILTER (returned AND lean = 'Rep') AS RepVotedCount,
       count(*) FILTER (returned AND lean = 'Unknown') AS UnknownVotedCount,
       DemVotedCount - RepVotedCount AS margin
FROM swept
GROUP BY CD, threshold
