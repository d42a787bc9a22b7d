-- Oracle: per device, first and last arrival day, active days, readings and clean readings.
SELECT device_id, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS active_days,
       count(*) AS readings, count(*) FILTER (WHERE value >= 0 AND NOT isnan(value)) AS clean_readings
FROM readings
GROUP BY device_id
