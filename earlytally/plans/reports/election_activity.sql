-- uses: active_election
SELECT election_name, ledger_rows, latest_receipt,
       election_name = (SELECT election_name FROM active_election) AS active,
       election_day IS NOT NULL AS configured,
       election_day, cycle_start
FROM (
    SELECT election_name, count(*) AS ledger_rows, max(receipt_ts) AS latest_receipt
    FROM ballots
    WHERE election_name IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN election_cycles USING (election_name)
