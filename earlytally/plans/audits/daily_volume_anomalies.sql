-- uses: enriched_ballots, active_cycle
WITH returns AS (
    SELECT county_name, receipt_ts::DATE AS return_date
    FROM enriched_ballots
    WHERE returned AND county_name IS NOT NULL
      AND return_date BETWEEN (SELECT cycle_start FROM active_cycle) AND (SELECT election_day FROM active_cycle)
),
county_days AS (
    SELECT county_name, count(*) AS in_county, unnest((SELECT list(DISTINCT return_date) FROM returns)) AS return_date
    FROM returns
    GROUP BY county_name
),
compared AS (
    SELECT county_name, return_date, coalesce(in_pair, 0) AS observed,
           in_county * on_day / (SELECT count(*) FROM returns) AS expected
    FROM county_days
    JOIN (SELECT return_date, count(*) AS on_day FROM returns GROUP BY ALL) USING (return_date)
    LEFT JOIN (SELECT county_name, return_date, count(*) AS in_pair FROM returns GROUP BY ALL)
        USING (county_name, return_date)
)
SELECT *, (observed - expected) / sqrt(expected) AS residual
FROM compared
WHERE abs(residual) > 3
