-- uses: district_readings
SELECT *,
       CASE
           WHEN likely_party IN ('sd', 'ld') THEN 'Dem'
           WHEN likely_party IN ('sr', 'lr') THEN 'Rep'
           WHEN likely_party IN ('nd', 'U', 'I') AND NOT isnan(support_score) THEN if(support_score >= 50, 'Dem', 'Rep')
           ELSE 'Unknown'
       END AS lean,
       CASE regexp_extract(coalesce(race_name, ''), '^(White|Black|Hispanic|Asian)')
           WHEN '' THEN 'Other'
           WHEN 'Asian' THEN 'API'
           ELSE regexp_extract(race_name, '^(White|Black|Hispanic)')
       END AS race
FROM voters
LEFT JOIN district_readings USING (district_code)
