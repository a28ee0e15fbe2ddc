-- uses: active_best_ballots, voter_profiles
WITH readings AS (
    SELECT locality_name, b.precinct_name AS ledger_precinct, county_name, p.precinct_name AS file_precinct,
           count(*) AS agreeing
    FROM active_best_ballots b
    JOIN voter_profiles p USING (voter_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (agreeing), (sum(agreeing) OVER precinct)::BIGINT AS matched, agreeing,
       agreeing / matched AS confidence
FROM readings
WHERE COLUMNS(*) IS NOT NULL
WINDOW precinct AS (PARTITION BY locality_name, ledger_precinct)
QUALIFY row_number() OVER (precinct ORDER BY agreeing DESC, county_name, file_precinct) = 1
