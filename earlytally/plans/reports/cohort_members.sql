-- uses: early_voters, classified_voters, district_readings
SELECT e.cohort, e.voter_id, d.district, coalesce(v.race, 'Unmatched') AS race
FROM early_voters e
LEFT JOIN district_readings d USING (district_code)
LEFT JOIN classified_voters v USING (voter_id)
UNION ALL
SELECT 'REG', voter_id, district, race FROM classified_voters
