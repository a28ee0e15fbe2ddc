-- uses: active_cycle
SELECT '2026-10-20 06:30' AS last_updated, 'warehouse / ledger' AS source, election_name,
       coalesce(label, 'Early Vote Report') AS election_label,
       election_day::VARCHAR AS election_day, cycle_start::VARCHAR AS cycle_start
FROM active_cycle
