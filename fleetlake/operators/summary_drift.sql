-- Oracle: summary keys that are duplicated, missing, orphaned or stale against a fresh rollup.
WITH fresh AS (
    SELECT dt, device_id, count(*) AS fresh_count,
           CAST((2 * sum(CAST(CAST(value AS DECIMAL(38, 2)) * 100 AS HUGEINT)) + count(*))
                // (2 * count(*)) AS DOUBLE) / 100 AS f_avg,
           min(value) AS f_min, max(value) AS f_max
    FROM readings
    WHERE value >= 0 AND NOT isnan(value)
    GROUP BY dt, device_id
), stored AS (
    SELECT dt, device_id, count(*) AS stored_rows, max(count) AS stored_count,
           min(avg_val) AS s_avg, min(min_val) AS s_min, min(max_val) AS s_max
    FROM device_metrics_agg
    GROUP BY dt, device_id
), both_sides AS (
    SELECT coalesce(s.dt, f.dt) AS dt, coalesce(s.device_id, f.device_id) AS device_id,
           CASE WHEN s.stored_rows > 1 THEN 'duplicate'
                WHEN s.stored_rows IS NULL THEN 'missing'
                WHEN f.fresh_count IS NULL THEN 'orphan'
                WHEN NOT (s.stored_count = f.fresh_count
                          AND s.s_avg IS NOT DISTINCT FROM f.f_avg
                          AND s.s_min IS NOT DISTINCT FROM f.f_min
                          AND s.s_max IS NOT DISTINCT FROM f.f_max) THEN 'stale'
           END AS issue,
           coalesce(s.stored_rows, 0) AS stored_rows, s.stored_count, f.fresh_count
    FROM stored s FULL OUTER JOIN fresh f ON s.dt = f.dt AND s.device_id = f.device_id
)
SELECT * FROM both_sides WHERE issue IS NOT NULL
