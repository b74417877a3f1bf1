-- Reason probabilities of the lines with an unknown reason, from counts over the lines with a known one.
WITH s AS (
  SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM breath_test_lines
), c AS (
  SELECT line_id, f[1] AS raw_reason,
    CASE f[1] WHEN 'Moving Traffic Violation' THEN 0 WHEN 'Other' THEN 1 WHEN 'Road Traffic Collision' THEN 2
              WHEN 'Suspicion of Alcohol' THEN 3 ELSE 99 END AS reason,
    CASE f[4] WHEN 'Weekday' THEN 0 WHEN 'Weekend' THEN 1 ELSE 99 END AS d,
    CASE f[5] WHEN '12am-4am' THEN 0 WHEN '4am-8am' THEN 1 WHEN '8am-12pm' THEN 2 WHEN '12pm-4pm' THEN 3
              WHEN '4pm-8pm' THEN 4 WHEN '8pm-12pm' THEN 5 ELSE 99 END AS t,
    CASE f[7] WHEN '16-19' THEN 0 WHEN '20-24' THEN 1 WHEN '25-29' THEN 2 WHEN '30-39' THEN 3 WHEN '40-49' THEN 4
              WHEN '50-59' THEN 5 WHEN '60-69' THEN 6 WHEN '70-98' THEN 7 WHEN 'Other' THEN 8 ELSE 99 END AS a,
    CASE f[8] WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 WHEN 'Unknown' THEN 2 ELSE 99 END AS g
  FROM s WHERE len(f) >= 8
), known AS (SELECT * FROM c WHERE reason <> 99
), n AS (SELECT r, (SELECT count(*) FROM known WHERE reason = r) AS n FROM range(4) x(r)
), tot AS (SELECT sum(n) AS total, count(*) FILTER (n > 0) AS seen FROM n
), asked AS (SELECT DISTINCT d, t, a, g FROM c WHERE reason = 99
), w AS (
  SELECT q.*, n.r, CASE WHEN n.n = 0 THEN 0.0 ELSE (n.n + 1.0) / (total + seen)
    * ((SELECT count(*) FROM known k WHERE k.reason = n.r AND k.d = q.d) + 1.0) / (4 * n.n + 24)
    * ((SELECT count(*) FROM known k WHERE k.reason = n.r AND k.t = q.t) + 1.0) / (4 * n.n + 24)
    * ((SELECT count(*) FROM known k WHERE k.reason = n.r AND k.a = q.a) + 1.0) / (4 * n.n + 24)
    * ((SELECT count(*) FROM known k WHERE k.reason = n.r AND k.g = q.g) + 1.0) / (4 * n.n + 24) END AS weight
  FROM asked q, n, tot
), p AS (SELECT d, t, a, g, list(weight ORDER BY r) AS ws FROM w GROUP BY d, t, a, g)
SELECT line_id, CAST(list_position(ws, list_max(ws)) - 1 AS INTEGER) AS reason, list_transform(ws, lambda x: x / list_sum(ws)) AS probability
FROM c JOIN p USING (d, t, a, g) WHERE c.reason = 99 AND raw_reason <> 'reason'
