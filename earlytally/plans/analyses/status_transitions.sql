WITH sightings AS (
    SELECT DISTINCT election_name, voter_id, ballot_status, loaded_ts
    FROM ballots
    WHERE election_name IS NOT NULL AND ballot_status IS NOT NULL AND voter_id <> 0
),
spells AS (
    SELECT * FROM sightings
    QUALIFY ballot_status IS DISTINCT FROM
            lag(ballot_status) OVER (PARTITION BY election_name, voter_id ORDER BY loaded_ts, ballot_status)
),
steps AS (
    SELECT election_name, voter_id, ballot_status AS from_status, lead(ballot_status) OVER history AS to_status,
           lead(loaded_ts::DATE) OVER history - loaded_ts::DATE AS days
    FROM spells
    WINDOW history AS (PARTITION BY election_name, voter_id ORDER BY loaded_ts, ballot_status)
)
SELECT election_name, from_status, to_status,
       count(*) AS moves, count(DISTINCT voter_id) AS people, avg(days) AS mean_days
FROM steps
WHERE to_status IS NOT NULL
GROUP BY ALL
