-- Oracle: the summary rows as stored and read back.
SELECT device_id, dt, count, avg_val, min_val, max_val, processed_at FROM device_metrics_agg
