-- uses: enriched_ballots, active_cycle
WITH returns AS (
    SELECT county_name, lean, greatest(receipt_ts::DATE, (SELECT cycle_start FROM active_cycle)) AS return_date
    FROM enriched_ballots
    WHERE returned AND county_name IS NOT NULL AND receipt_ts < (SELECT as_of FROM active_cycle)
),
calendar AS (
    SELECT county_name,
           unnest((SELECT generate_series(cycle_start, as_of - 1, INTERVAL 1 DAY) FROM active_cycle))::DATE
               AS return_date
    FROM (SELECT DISTINCT county_name FROM returns)
),
days AS (
    SELECT county_name, return_date, count(lean) AS returned,
           count(*) FILTER (lean = 'Dem') AS dem, count(*) FILTER (lean = 'Rep') AS rep
    FROM calendar
    LEFT JOIN returns USING (county_name, return_date)
    GROUP BY ALL
)
SELECT *, (sum(COLUMNS('^(returned|dem|rep)$')) OVER so_far)::BIGINT AS "cum_\1",
       avg(returned) OVER (so_far ROWS 6 PRECEDING) AS mean_7d
FROM days
WINDOW so_far AS (PARTITION BY county_name ORDER BY return_date)
