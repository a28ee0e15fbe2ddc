-- uses: voter_profiles, voter_file_upsert
WITH upserts AS (FROM voter_file_upsert WHERE change_id IS NOT NULL),
moves AS (
    SELECT p.county_name AS old_county, u.county_name AS new_county
    FROM voter_profiles p
    JOIN upserts u USING (voter_id)
    WHERE old_county IS DISTINCT FROM new_county
),
flows AS (
    SELECT county_name, 'registered' AS flow FROM upserts ANTI JOIN voter_profiles USING (voter_id)
    UNION ALL SELECT county_name, 'removed' FROM voter_profiles ANTI JOIN voter_file_upsert USING (voter_id)
    UNION ALL SELECT new_county, 'moved_in' FROM moves
    UNION ALL SELECT old_county, 'moved_out' FROM moves
)
SELECT county_name,
       count(*) FILTER (flow = 'registered') AS registered,
       count(*) FILTER (flow = 'moved_in') AS moved_in,
       count(*) FILTER (flow = 'moved_out') AS moved_out,
       count(*) FILTER (flow = 'removed') AS removed,
       registered + moved_in - moved_out - removed AS net
FROM flows
GROUP BY county_name
