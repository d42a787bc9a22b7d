-- Oracle: the readings as written to and read back from the lake (non-finite values as null).
SELECT device_id, ts, CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value, dt FROM readings
