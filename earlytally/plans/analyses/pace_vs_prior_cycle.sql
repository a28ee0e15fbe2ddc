-- uses: active_best_ballots, prior_best_ballots, active_cycle, district_readings
WITH returns AS (
    SELECT unnest(['statewide', district]) AS scope, is_current, lead
    FROM (
        SELECT district_code, true AS is_current, (SELECT election_day FROM active_cycle) - receipt_ts::DATE AS lead
        FROM active_best_ballots WHERE returned
        UNION ALL
        SELECT district_code, false, (SELECT prior_election_day FROM active_cycle) - receipt_ts::DATE
        FROM prior_best_ballots WHERE returned
        UNION ALL
        SELECT NULL, NULL, NULL -- keeps the statewide series when there are no returns
    )
    LEFT JOIN district_readings USING (district_code)
)
SELECT scope, days_out,
       count(*) FILTER (is_current AND lead >= days_out) AS current_returned,
       count(*) FILTER (NOT is_current AND lead >= days_out) AS prior_returned,
       current_returned / nullif(prior_returned, 0) AS pace
FROM (SELECT *, unnest(generate_series(0, (SELECT election_day - cycle_start FROM active_cycle)))::INTEGER AS days_out
      FROM returns)
WHERE scope IS NOT NULL
GROUP BY scope, days_out
