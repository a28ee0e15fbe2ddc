-- uses: cohort_shares
SELECT scope, race, n.share,
       n.share / nullif(r.share, 0) AS vs_registered,
       n.share / nullif(b.share, 0) AS vs_baseline,
       n.share / nullif(s.share, 0) AS vs_sameday,
       n.members / nullif(r.members, 0) AS turnout_rate
FROM (FROM cohort_shares WHERE cohort = 'NOW') n
LEFT JOIN (FROM cohort_shares WHERE cohort = 'REG') r USING (scope, race)
LEFT JOIN (FROM cohort_shares WHERE cohort = 'BASE') b USING (scope, race)
LEFT JOIN (FROM cohort_shares WHERE cohort = 'SAME') s USING (scope, race)
