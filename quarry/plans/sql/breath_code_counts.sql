-- Encodable lines per code of each coded column.
WITH s AS (
  SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM breath_test_lines
), e AS (SELECT * FROM s WHERE len(f) >= 8), c AS (
  SELECT *,
    CASE f[8] WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 WHEN 'Unknown' THEN 2 ELSE 99 END AS gender,
    CASE f[1] WHEN 'Moving Traffic Violation' THEN 0 WHEN 'Other' THEN 1 WHEN 'Road Traffic Collision' THEN 2
              WHEN 'Suspicion of Alcohol' THEN 3 ELSE 99 END AS reason,
    CASE f[4] WHEN 'Weekday' THEN 0 WHEN 'Weekend' THEN 1 ELSE 99 END AS day_type,
    CASE f[5] WHEN '12am-4am' THEN 0 WHEN '4am-8am' THEN 1 WHEN '8am-12pm' THEN 2 WHEN '12pm-4pm' THEN 3
              WHEN '4pm-8pm' THEN 4 WHEN '8pm-12pm' THEN 5 ELSE 99 END AS time_band,
    f[6] AS reading,
    CASE f[7] WHEN '16-19' THEN 0 WHEN '20-24' THEN 1 WHEN '25-29' THEN 2 WHEN '30-39' THEN 3 WHEN '40-49' THEN 4
              WHEN '50-59' THEN 5 WHEN '60-69' THEN 6 WHEN '70-98' THEN 7 WHEN 'Other' THEN 8 ELSE 99 END AS age_band
  FROM e
)
SELECT 'gender' AS "column", gender AS code, count(*) AS lines FROM c GROUP BY 2
UNION ALL SELECT 'reason', reason, count(*) FROM c GROUP BY 2
UNION ALL SELECT 'day_type', day_type, count(*) FROM c GROUP BY 2
UNION ALL SELECT 'time_band', time_band, count(*) FROM c GROUP BY 2
UNION ALL SELECT 'age_band', age_band, count(*) FROM c GROUP BY 2
