-- uses: active_best_ballots, prior_best_ballots
WITH current_voters AS (SELECT voter_id FROM active_best_ballots WHERE returned AND voter_id IS NOT NULL),
prior_voters AS (SELECT voter_id FROM prior_best_ballots WHERE returned AND voter_id IS NOT NULL),
persons AS (
    SELECT voter_id FROM voters UNION SELECT voter_id FROM baseline_turnout UNION SELECT voter_id FROM extra_turnout
    UNION FROM current_voters UNION FROM prior_voters
),
patterns AS (
    SELECT coalesce(b.kind, 'none') AS baseline, coalesce(e.kind, 'none') AS extra,
           voter_id IN (FROM prior_voters) AS prior_early,
           voter_id IN (FROM current_voters) AS current_early,
           voter_id IN (SELECT voter_id FROM voters WHERE voter_id IS NOT NULL) AS registered
    FROM persons
    LEFT JOIN (
        SELECT voter_id, min(if(starts_with(early_flag, 'True'), 'early', 'other')) AS kind
        FROM baseline_turnout GROUP BY ALL
    ) b USING (voter_id)
    LEFT JOIN (
        SELECT voter_id, min(if(starts_with(early_flag, 'True'), 'early', 'other')) AS kind
        FROM extra_turnout GROUP BY ALL
    ) e USING (voter_id)
    WHERE voter_id <> 0
)
SELECT *, count(*) AS people FROM patterns GROUP BY ALL
