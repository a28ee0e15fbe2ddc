-- Every district code in use that stands for a district, and that district.
SELECT district_code, lpad(ltrim(trim(district_code, ' '), '+0'), 2, '0') AS district
FROM (
    SELECT district_code FROM ballots
    UNION SELECT district_code FROM voters
    UNION SELECT district_code FROM voter_updates
    UNION SELECT district_code FROM prior_ballots
    UNION SELECT district_code FROM baseline_turnout
)
WHERE regexp_full_match(district_code, ' *\+?0*[1-9][0-9]? *')
