-- uses: active_best_ballots, active_cycle
WITH calendar AS (
    SELECT locality_name,
           unnest((SELECT generate_series(cycle_start, election_day, INTERVAL 1 DAY) FROM active_cycle))::DATE AS day
    FROM (SELECT DISTINCT locality_name FROM locality_map WHERE locality_name IS NOT NULL)
),
silent AS (
    SELECT *, day - (row_number() OVER (PARTITION BY locality_name ORDER BY day))::INTEGER AS run
    FROM (FROM calendar EXCEPT SELECT locality_name, receipt_ts::DATE FROM active_best_ballots WHERE returned)
)
SELECT locality_name, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS days
FROM silent
GROUP BY locality_name, run
HAVING count(*) >= 3
