-- uses: active_best_ballots, voter_identity_clusters, voter_profiles, precinct_name_crosswalk, stray_district_records
-- DuckDB's edit distance counts bytes, so accents are stripped for it; unlike the job, it takes no accent for an edit.
WITH people AS (
    SELECT coalesce(cluster_id, voter_id) AS person_id, b.*, count(*) OVER person AS merged_rows
    FROM active_best_ballots b
    LEFT JOIN voter_identity_clusters USING (voter_id)
    WINDOW person AS (PARTITION BY coalesce(cluster_id, voter_id))
    QUALIFY row_number() OVER (
        person ORDER BY status_priority, receipt_ts DESC NULLS LAST, ballot_status, ongoing NULLS LAST,
                        district_code NULLS LAST, locality_name NULLS LAST, precinct_name NULLS LAST, voter_id
    ) = 1
), offices AS (
    SELECT named.locality_name, known.county_name,
           levenshtein(strip_accents(upper(trim(named.locality_name, ' '))),
                       strip_accents(upper(trim(known.locality_name, ' ')))) AS distance
    FROM (SELECT DISTINCT locality_name FROM ballots) named, locality_map known
    WHERE distance <= 2
    QUALIFY row_number() OVER (
        PARTITION BY named.locality_name
        ORDER BY named.locality_name <> known.locality_name, distance, known.locality_name, county_name NULLS LAST
    ) = 1
), placed AS (
    SELECT people.*,
           CASE
               WHEN p.county_name IS NOT NULL AND p.precinct_name IS NOT NULL
                   THEN [p.county_name, p.precinct_name, 'voter_file']
               WHEN c.county_name IS NOT NULL THEN [c.county_name, c.file_precinct, 'crosswalk']
               WHEN o.county_name IS NOT NULL THEN [o.county_name, people.precinct_name, 'locality']
               ELSE [NULL, people.precinct_name, 'none']
           END AS place
    FROM people
    LEFT JOIN voter_profiles p USING (voter_id)
    LEFT JOIN precinct_name_crosswalk c
        ON c.locality_name = people.locality_name AND c.ledger_precinct = people.precinct_name
    LEFT JOIN offices o ON o.locality_name = people.locality_name
)
SELECT person_id, placed.voter_id, ballot_status, receipt_ts, merged_rows, place[1] AS county_name,
       place[2] AS precinct_name, place[3] AS place_source, coalesce(home_district, district) AS district,
       home_district IS NOT NULL AS district_repaired
FROM placed
LEFT JOIN district_readings USING (district_code)
LEFT JOIN stray_district_records s ON s.voter_id IS NOT DISTINCT FROM placed.voter_id
