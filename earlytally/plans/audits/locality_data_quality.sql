-- uses: active_best_ballots, active_cycle, district_readings
SELECT *, (ballots - unmatched) / ballots AS match_rate
FROM (
    SELECT locality_name, count(*) AS ballots,
           count(*) FILTER (NOT EXISTS (SELECT 1 FROM voters v WHERE v.voter_id = b.voter_id)) AS unmatched,
           count(*) FILTER (method IS NOT NULL AND receipt_ts IS NULL) AS undated,
           count(*) FILTER (receipt_ts::DATE < cycle_start) AS before_start,
           count(*) FILTER (receipt_ts::DATE > election_day) AS after_election,
           count(*) FILTER (district IS NULL) AS bad_district
    FROM active_best_ballots b
    JOIN active_cycle USING (election_name)
    LEFT JOIN district_readings USING (district_code)
    GROUP BY locality_name
)
