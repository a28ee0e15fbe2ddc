-- uses: first_best_ballots, active_best_ballots, active_cycle
WITH counted AS (
    SELECT voter_id, greatest(receipt_ts::DATE, cycle_start) AS return_date,
           bool_or(is_first) AS in_first, bool_or(NOT is_first) AS in_final
    FROM (SELECT *, true AS is_first FROM first_best_ballots UNION ALL SELECT *, false FROM active_best_ballots)
    JOIN active_cycle USING (election_name)
    WHERE returned AND receipt_ts < as_of
    GROUP BY ALL
)
SELECT return_date,
       count(*) FILTER (in_first) AS first_count,
       count(*) FILTER (NOT in_first) AS added,
       count(*) FILTER (NOT in_final) AS removed,
       count(*) FILTER (in_final) AS final_count
FROM counted
GROUP BY ALL
