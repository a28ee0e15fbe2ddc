WITH lags AS (
    SELECT election_name, locality_name, (min(loaded_ts)::DATE - receipt_ts::DATE)::INTEGER AS lag
    FROM ballots
    WHERE election_name IS NOT NULL AND receipt_ts IS NOT NULL
      AND ballot_status IN ('Marked', 'Pre-Processed', 'On Machine')
    GROUP BY election_name, locality_name, voter_id, ballot_status, receipt_ts
)
SELECT election_name, locality_name, count(*) AS reports, count(*) FILTER (lag < 0) AS future_dated,
       avg(lag) FILTER (lag >= 0) AS mean_lag,
       (list(lag ORDER BY lag) FILTER (lag >= 0))[(9 * (reports - future_dated) + 9) // 10] AS p90_lag,
       max(lag) FILTER (lag >= 0) AS max_lag
FROM lags
GROUP BY election_name, locality_name
