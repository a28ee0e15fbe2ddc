-- uses: active_best_ballots, voter_profiles
WITH changes AS (
    SELECT voter_id, changed_ts, change_id,
           CASE
               WHEN change_type = 'delete' THEN 'Unknown'
               WHEN likely_party IN ('sd', 'ld') THEN 'Dem'
               WHEN likely_party IN ('sr', 'lr') THEN 'Rep'
               WHEN likely_party IN ('nd', 'U', 'I') AND NOT isnan(support_score)
                   THEN if(support_score >= 50, 'Dem', 'Rep')
               ELSE 'Unknown'
           END AS lean
    FROM voter_updates
    WHERE change_type IN ('upsert', 'delete')
),
classified AS (
    SELECT coalesce(p.lean, 'Unknown') AS lean_on_file,
           (SELECT first(lean ORDER BY changed_ts DESC, change_id DESC) FROM changes c
            WHERE c.voter_id = b.voter_id AND changed_ts <= b.receipt_ts) AS in_force,
           (SELECT first(lean ORDER BY changed_ts DESC, change_id DESC) FROM changes c
            WHERE c.voter_id = b.voter_id) AS latest
    FROM active_best_ballots b
    LEFT JOIN voter_profiles p USING (voter_id)
    WHERE returned
)
SELECT lean_on_file, coalesce(in_force, lean_on_file) AS lean_at_receipt, coalesce(latest, lean_on_file) AS lean_latest,
       count(*) AS ballots
FROM classified
GROUP BY ALL
