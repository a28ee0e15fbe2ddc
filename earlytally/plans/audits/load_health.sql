WITH loads AS (
    SELECT loaded_ts::DATE AS load_date, count(*) AS ledger_rows, count(*) FILTER (copy = 1) AS new_rows,
           count(DISTINCT locality_name) FILTER (copy = 1) AS offices
    FROM (
        SELECT *,
               row_number() OVER (
                   PARTITION BY voter_id, election_name, ballot_status, receipt_ts, ongoing, locality_name,
                                precinct_name, district_code
                   ORDER BY loaded_ts
               ) AS copy
        FROM ballots
    )
    GROUP BY ALL
), mornings AS (
    SELECT load_date, coalesce(ledger_rows, 0) AS ledger_rows, coalesce(new_rows, 0) AS new_rows,
           coalesce(offices, 0) AS offices
    FROM (SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date FROM loads)
    LEFT JOIN loads USING (load_date)
)
SELECT today.*, coalesce(earlier.offices, 0) AS offices_week_before, 2 * today.offices < offices_week_before AS suspect
FROM mornings today
LEFT JOIN mornings earlier ON earlier.load_date = today.load_date - 7
