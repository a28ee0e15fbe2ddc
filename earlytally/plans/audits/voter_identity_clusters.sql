-- uses: active_best_ballots
WITH RECURSIVE links AS (
    SELECT DISTINCT a.voter_id, b.voter_id AS other
    FROM voters a
    JOIN voters b ON a.voter_file_id = b.voter_file_id AND a.voter_id <> b.voter_id
),
reach AS (
    SELECT voter_id, voter_id AS other FROM links
    UNION
    SELECT reach.voter_id, links.other FROM reach JOIN links ON links.voter_id = reach.other
)
SELECT reach.voter_id, min(other) AS cluster_id, count(*) AS cluster_size, count(*) FILTER (returned) AS cluster_returns
FROM reach
LEFT JOIN active_best_ballots b ON b.voter_id = other
GROUP BY reach.voter_id
