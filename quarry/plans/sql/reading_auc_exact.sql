-- Exact ROC area of whole-number readings for suspicion-of-alcohol stops (ties count half).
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
), p AS (
  SELECT CASE WHEN f[1] = 'Suspicion of Alcohol' THEN 1 ELSE 0 END AS y, CAST(f[6] AS BIGINT) AS x
  FROM e WHERE f[1] IN ('Moving Traffic Violation', 'Other', 'Road Traffic Collision', 'Suspicion of Alcohol')
    AND regexp_full_match(f[6], '[0-9]+')
), g AS (SELECT x, sum(y) AS pos, sum(1 - y) AS neg FROM p GROUP BY x),
w AS (SELECT x, pos, neg, coalesce(sum(neg) OVER (ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM w
