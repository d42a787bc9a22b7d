-- Oracle: each launch request's process date; empty or null means yesterday in UTC.
SELECT run_id, d AS process_date, d IS NOT NULL AS valid
FROM (
    SELECT run_id,
           CASE WHEN process_date IS NULL OR process_date = ''
                    THEN CAST(timezone('UTC', requested_at) AS DATE) - 1
                WHEN regexp_full_match(process_date, '\d{4}-\d{2}-\d{2}') AND process_date NOT LIKE '0000%'
                    THEN TRY_CAST(process_date AS DATE)
           END AS d
    FROM etl_runs
)
