-- Oracle: the day's source rows whose key the target lacks.
WITH src AS (
    SELECT device_id, dt, count(*) AS count,
           CAST((2 * sum(CAST(CAST(value AS DECIMAL(38, 2)) * 100 AS HUGEINT)) + count(*))
                // (2 * count(*)) AS DOUBLE) / 100 AS avg_val,
           min(value) AS min_val, max(value) AS max_val, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS processed_at
    FROM readings
    WHERE value >= 0 AND NOT isnan(value) AND dt = DATE '2024-05-15'
    GROUP BY device_id, dt
)
SELECT s.* FROM src s
WHERE NOT EXISTS (SELECT 1 FROM device_metrics_agg t WHERE t.dt = s.dt AND t.device_id = s.device_id)
