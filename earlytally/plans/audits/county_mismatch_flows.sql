-- uses: active_best_ballots, voter_profiles
SELECT county_name AS file_county, ledger_county, count(*) AS ballots, count(*) FILTER (b.returned) AS returned
FROM active_best_ballots b
JOIN voter_profiles USING (voter_id)
JOIN (
    SELECT locality_name, any_value(county_name) AS ledger_county
    FROM locality_map
    GROUP BY locality_name
    HAVING count(DISTINCT county_name) = 1
) USING (locality_name)
WHERE county_name <> ledger_county
GROUP BY ALL
