-- uses: cohort_members, active_cycle
WITH names AS (
    SELECT unnest(['NOW', 'BASE', 'EXTRA', 'SAME', 'REG']) AS cohort,
           unnest([current_key, baseline_key, extra_key, sameday_key, 'REG']) AS cycle_key,
           unnest([label, baseline_label, extra_label, sameday_label, 'Registered']) AS label
    FROM active_cycle
    WHERE baseline_key IS NOT NULL
),
scoped AS (
    SELECT cohort, 'statewide' AS scope, race FROM cohort_members
    UNION ALL
    SELECT cohort, district, race FROM cohort_members WHERE district IS NOT NULL
)
SELECT cohort, cycle_key, label, coalesce(scope, 'statewide') AS scope,
       count(*) FILTER (race = 'White') AS White,
       count(*) FILTER (race = 'Black') AS Black,
       count(*) FILTER (race = 'Hispanic') AS Hispanic,
       count(*) FILTER (race = 'API') AS API,
       count(*) FILTER (race = 'Other') AS Other,
       count(*) FILTER (race = 'Unmatched') AS Unmatched
FROM names
LEFT JOIN scoped USING (cohort)
GROUP BY ALL
