-- Oracle: the readings of arrival day 2024-05-15.
SELECT device_id, ts, value, dt FROM readings WHERE dt = DATE '2024-05-15'
