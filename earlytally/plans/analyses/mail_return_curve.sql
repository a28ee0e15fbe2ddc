-- uses: active_best_ballots, active_cycle, voter_profiles
WITH watches AS (
    SELECT coalesce(lean, 'Unknown') AS lean, returned AND receipt_ts::DATE <= election_day AS in_time,
           greatest(if(in_time, receipt_ts::DATE, election_day) - issued, 0)::INTEGER AS days,
           in_time AND ballot_status <> 'On Machine' AS came_back
    FROM (SELECT election_name, voter_id, min(loaded_ts)::DATE AS issued
          FROM ballots WHERE ballot_status = 'Issued' GROUP BY ALL)
    JOIN active_best_ballots USING (election_name, voter_id)
    JOIN active_cycle USING (election_name)
    LEFT JOIN voter_profiles USING (voter_id)
    WHERE voter_id <> 0 AND issued <= election_day
),
ends AS (
    SELECT lean, days, (sum(count(*)) OVER (PARTITION BY lean ORDER BY days DESC))::BIGINT AS at_risk,
           count(*) FILTER (came_back) AS returned, count(*) FILTER (NOT came_back) AS censored
    FROM watches
    GROUP BY lean, days
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY lean ORDER BY days) AS still_out FROM ends
