SELECT *
FROM (
    SELECT *,
           coalesce(list_position(['Marked', 'Pre-Processed', 'On Machine', 'Unmarked'], ballot_status), 5)
               AS status_priority,
           ['Mail', 'Mail', 'InPerson'][status_priority] AS method,
           method IS NOT NULL AND receipt_ts IS NOT NULL AS returned
    FROM prior_ballots
    WHERE ballot_status NOT IN ('Deleted', 'Not Issued')
)
QUALIFY row_number() OVER (
    PARTITION BY voter_id ORDER BY status_priority, receipt_ts DESC NULLS LAST, ballot_status, district_code NULLS LAST
) = 1
