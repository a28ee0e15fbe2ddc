SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count
FROM (
    SELECT 'ballots' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM ballots
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'voters' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM voters
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'locality_map' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM locality_map
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'baseline_turnout' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM baseline_turnout
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'extra_turnout' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM extra_turnout
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'prior_ballots' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM prior_ballots
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
)
