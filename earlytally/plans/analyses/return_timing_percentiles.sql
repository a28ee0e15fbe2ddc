-- uses: enriched_ballots, active_cycle
SELECT county_name, method, lean, len(leads) AS returned,
       leads[(len(leads) + 9) // 10] AS p10, leads[(len(leads) + 1) // 2] AS p50,
       leads[(9 * len(leads) + 9) // 10] AS p90
FROM (
    SELECT county_name, method, lean,
           list_sort(list(((SELECT election_day FROM active_cycle) - receipt_ts::DATE)::INTEGER)) AS leads
    FROM enriched_ballots
    WHERE returned
    GROUP BY ALL
)
