-- Oracle: the summary rows with the seven columns in order.
SELECT device_id, dt, count, avg_val, min_val, max_val, processed_at FROM device_metrics_agg
