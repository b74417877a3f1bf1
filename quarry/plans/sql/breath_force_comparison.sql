-- Mean reading of every force against the mean of all stops alike in reason, day type and time band.
WITH s AS (
  SELECT DISTINCT ON (line_id) force_code,
    CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM breath_test_lines
), c AS (
  SELECT force_code, CAST(f[6] AS DOUBLE) AS reading,
    CASE WHEN f[1] IN ('Moving Traffic Violation', 'Other', 'Road Traffic Collision', 'Suspicion of Alcohol') THEN f[1] ELSE '99' END AS reason,
    CASE WHEN f[4] IN ('Weekday', 'Weekend') THEN f[4] ELSE '99' END AS day_type,
    CASE WHEN f[5] IN ('12am-4am', '4am-8am', '8am-12pm', '12pm-4pm', '4pm-8pm', '8pm-12pm') THEN f[5] ELSE '99' END AS time_band
  FROM s WHERE len(f) >= 8 AND regexp_full_match(f[6], '[0-9]+')
), e AS (
  SELECT force_code, reading, avg(reading) OVER (PARTITION BY reason, day_type, time_band) AS expected FROM c
)
SELECT force_code, count(*) AS readings, avg(reading) AS mean_reading, avg(expected) AS expected_reading,
  CASE WHEN avg(expected) <> 0 THEN avg(reading) / avg(expected) END AS ratio
FROM e GROUP BY force_code
