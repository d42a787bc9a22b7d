-- Oracle: the rounded exact mean per (dt, device_id).
-- Exact two-place mean: whole cents, rounded half up with integer division.
SELECT dt, device_id, avg_val FROM (
    SELECT device_id, dt, count(*) AS count,
           CAST((2 * sum(CAST(CAST(value AS DECIMAL(38, 2)) * 100 AS HUGEINT)) + count(*))
                // (2 * count(*)) AS DOUBLE) / 100 AS avg_val,
           min(value) AS min_val, max(value) AS max_val, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS processed_at
    FROM readings
    WHERE value >= 0 AND NOT isnan(value)
    GROUP BY device_id, dt
)
