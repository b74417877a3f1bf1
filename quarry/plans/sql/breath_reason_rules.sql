-- Conditions on coded columns that hold together with a reason in at least 1% of the lines.
WITH s AS (
  SELECT DISTINCT ON (line_id)
    CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM breath_test_lines
), c AS (
  SELECT
    CASE f[8] WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 WHEN 'Unknown' THEN 2 ELSE 99 END AS gender,
    CASE f[1] WHEN 'Moving Traffic Violation' THEN 0 WHEN 'Other' THEN 1 WHEN 'Road Traffic Collision' THEN 2
              WHEN 'Suspicion of Alcohol' THEN 3 ELSE 99 END AS reason,
    CASE f[4] WHEN 'Weekday' THEN 0 WHEN 'Weekend' THEN 1 ELSE 99 END AS day_type,
    CASE f[5] WHEN '12am-4am' THEN 0 WHEN '4am-8am' THEN 1 WHEN '8am-12pm' THEN 2 WHEN '12pm-4pm' THEN 3
              WHEN '4pm-8pm' THEN 4 WHEN '8pm-12pm' THEN 5 ELSE 99 END AS time_band,
    CASE f[7] WHEN '16-19' THEN 0 WHEN '20-24' THEN 1 WHEN '25-29' THEN 2 WHEN '30-39' THEN 3 WHEN '40-49' THEN 4
              WHEN '50-59' THEN 5 WHEN '60-69' THEN 6 WHEN '70-98' THEN 7 WHEN 'Other' THEN 8 ELSE 99 END AS age_band
  FROM s WHERE len(f) >= 8
), met AS (
  SELECT day_type, time_band, age_band, gender, count(*) AS met,
    grouping(day_type, time_band, age_band, gender) AS open
  FROM c GROUP BY CUBE (day_type, time_band, age_band, gender)
), both_hold AS (
  SELECT r.reason, m.*, (
    SELECT count(*) FROM c WHERE c.reason = r.reason
      AND (m.day_type IS NULL OR c.day_type = m.day_type) AND (m.time_band IS NULL OR c.time_band = m.time_band)
      AND (m.age_band IS NULL OR c.age_band = m.age_band) AND (m.gender IS NULL OR c.gender = m.gender)
  ) AS lines
  FROM met m CROSS JOIN (SELECT unnest([0, 1, 2, 3]) AS reason) r
  WHERE m.open < 15 AND 99 NOT IN (coalesce(day_type, 0), coalesce(time_band, 0), coalesce(age_band, 0), coalesce(gender, 0))
)
SELECT day_type, time_band, age_band, gender, reason, lines, lines / met AS confidence,
  (lines / met) / ((SELECT count(*) FROM c WHERE c.reason = b.reason) / (SELECT count(*) FROM c)) AS lift
FROM both_hold b WHERE lines * 100 >= (SELECT count(*) FROM c)
