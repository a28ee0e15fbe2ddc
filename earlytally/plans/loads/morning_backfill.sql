-- uses: live_ballots, active_cycle, classified_voters
WITH season AS (
    SELECT election_name, generate_series(cycle_start, election_day + 1, INTERVAL 1 DAY)::DATE[] AS mornings
    FROM active_cycle
),
best AS (
    SELECT *
    FROM (SELECT live_ballots.*, unnest(mornings) AS morning FROM live_ballots JOIN season USING (election_name))
    WHERE loaded_ts::DATE <= morning
    QUALIFY standing = min(standing) OVER (PARTITION BY morning, voter_id)
),
enriched AS (
    SELECT morning, coalesce(lean, 'Unknown') AS lean, returned, outstanding AS is_out, method
    FROM best
    LEFT JOIN classified_voters USING (voter_id)
    LEFT JOIN locality_map USING (locality_name)
)
SELECT morning, lean, count(*) FILTER (returned) AS voted, count(*) FILTER (is_out) AS outstanding,
       count(*) FILTER (method = 'InPerson') AS in_person, count(*) FILTER (method = 'Mail') AS mail
FROM (SELECT morning, unnest(['Dem', 'Rep', 'Unknown']) AS lean FROM (SELECT unnest(mornings) AS morning FROM season))
LEFT JOIN enriched USING (morning, lean)
GROUP BY ALL
