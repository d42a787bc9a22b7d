-- Oracle: per arrival day, readings whose own UTC day is earlier, the same, later or unknown.
SELECT dt,
       count(*) FILTER (WHERE CAST(timezone('UTC', ts) AS DATE) < dt) AS earlier,
       count(*) FILTER (WHERE CAST(timezone('UTC', ts) AS DATE) = dt) AS same_day,
       count(*) FILTER (WHERE CAST(timezone('UTC', ts) AS DATE) > dt) AS later,
       count(*) FILTER (WHERE ts IS NULL) AS no_time,
       count(*) AS total
FROM readings GROUP BY dt
