-- uses: active_best_ballots, prior_best_ballots, active_cycle
SELECT 'NOW' AS cohort, voter_id, district_code FROM active_best_ballots WHERE returned
UNION ALL
SELECT 'BASE', voter_id, district_code FROM baseline_turnout WHERE starts_with(early_flag, 'True')
UNION ALL
SELECT 'EXTRA', voter_id, NULL FROM extra_turnout WHERE starts_with(early_flag, 'True')
UNION ALL
SELECT 'SAME', voter_id, district_code
FROM prior_best_ballots
WHERE returned AND receipt_ts::DATE <= (SELECT same_day_cutoff FROM active_cycle)
