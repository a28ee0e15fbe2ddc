-- uses: cohort_members, voter_profiles
SELECT cohort, p.district AS current_district,
       count(*) FILTER (m.race = 'White') AS White,
       count(*) FILTER (m.race = 'Black') AS Black,
       count(*) FILTER (m.race = 'Hispanic') AS Hispanic,
       count(*) FILTER (m.race = 'API') AS API,
       count(*) FILTER (m.race = 'Other') AS Other,
       count(*) FILTER (m.race = 'Unmatched') AS Unmatched,
       count(*) FILTER (m.district <> p.district) AS moved
FROM cohort_members m
LEFT JOIN voter_profiles p USING (voter_id)
WHERE cohort <> 'REG'
GROUP BY ALL
