WITH split AS (
    SELECT *,
           regexp_full_match(raw_line || ',', '(?:(?:[^",]*|"(?:[^"]|"")*"),){8}') AS well_shaped,
           [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM ledger_lines
),
judged AS (
    SELECT line_id, file_name,
           CASE
               WHEN raw_line = '' THEN 'blank'
               WHEN starts_with(raw_line, 'voter_id,') THEN 'header'
               WHEN NOT well_shaped THEN 'bad_shape'
               WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'bad_id'
               WHEN fields[4] IS DISTINCT FROM TRY_CAST(fields[4] AS TIMESTAMP)::VARCHAR OR length(fields[4]) <> 19
                   THEN 'bad_time'
               ELSE 'loaded'
           END AS outcome,
           if(outcome = 'loaded', fields, NULL) AS record
    FROM split
)
SELECT line_id, file_name, outcome,
       record[1]::BIGINT AS voter_id, record[2] AS election_name, record[3] AS ballot_status,
       record[4]::TIMESTAMP AS receipt_ts, record[5] AS ongoing, record[6] AS locality_name, record[7] AS precinct_name,
       record[8] AS district_code
FROM judged
