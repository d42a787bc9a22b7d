-- Oracle: readings of arrival days 2024-05-10 to 2024-05-16.
SELECT device_id, ts, value, dt FROM readings WHERE dt BETWEEN DATE '2024-05-10' AND DATE '2024-05-16'
