-- Oracle: each reading's time as ISO text in UTC, six fraction digits unless they are all zero.
SELECT device_id, ts, dt,
       CASE WHEN ts IS NULL THEN NULL
            WHEN microsecond(timezone('UTC', ts)) % 1000000 = 0
                THEN strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S') || '+00:00'
            ELSE strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' END AS ts_text
FROM readings
