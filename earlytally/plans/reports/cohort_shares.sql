-- uses: cohort_comparison
SELECT cohort, scope, race, members, matched, members / nullif(matched, 0) AS share
FROM (
    SELECT cohort, scope,
           unnest(['White', 'Black', 'Hispanic', 'API', 'Other']) AS race,
           unnest([White, Black, Hispanic, API, Other]) AS members,
           White + Black + Hispanic + API + Other AS matched
    FROM cohort_comparison
)
