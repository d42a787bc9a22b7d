-- Oracle: readings whose value is a number >= 0.
SELECT device_id, ts, value, dt FROM readings WHERE value >= 0 AND NOT isnan(value)
