-- uses: cohort_members
SELECT cohort, list(DISTINCT voter_id) AS voter_ids
FROM cohort_members
WHERE voter_id IS NOT NULL
GROUP BY cohort
