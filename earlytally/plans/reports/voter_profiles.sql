-- uses: classified_voters
SELECT voter_id, county_name, precinct_name, district, lean, race, support_score
FROM classified_voters
WHERE voter_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY voter_id
    ORDER BY voter_file_id DESC NULLS LAST, county_name NULLS LAST, precinct_name NULLS LAST, likely_party NULLS LAST,
             support_score NULLS LAST, district_code NULLS LAST, race_name NULLS LAST
) = 1
