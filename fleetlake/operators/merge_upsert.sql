-- Oracle: the whole target after upserting the rollup of every day.
WITH src AS (
    SELECT device_id, dt, count(*) AS count,
           CAST((2 * sum(CAST(CAST(value AS DECIMAL(38, 2)) * 100 AS HUGEINT)) + count(*))
                // (2 * count(*)) AS DOUBLE) / 100 AS avg_val,
           min(value) AS min_val, max(value) AS max_val, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS processed_at
    FROM readings
    WHERE value >= 0 AND NOT isnan(value)
    GROUP BY device_id, dt
)
SELECT t.device_id, t.dt,
       CASE WHEN s.device_id IS NULL THEN t.count ELSE s.count END AS count,
       CASE WHEN s.device_id IS NULL THEN t.avg_val ELSE s.avg_val END AS avg_val,
       CASE WHEN s.device_id IS NULL THEN t.min_val ELSE s.min_val END AS min_val,
       CASE WHEN s.device_id IS NULL THEN t.max_val ELSE s.max_val END AS max_val,
       CASE WHEN s.device_id IS NULL THEN t.processed_at ELSE s.processed_at END AS processed_at
FROM device_metrics_agg t LEFT JOIN src s ON t.dt = s.dt AND t.device_id = s.device_id
UNION ALL
SELECT s.* FROM src s
WHERE NOT EXISTS (SELECT 1 FROM device_metrics_agg t WHERE t.dt = s.dt AND t.device_id = s.device_id)
