-- Per source file, what a load of every line once brings in, turns away and still misses.
WITH s AS (
  SELECT DISTINCT ON (line_id) source_file, line_no,
    CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM breath_test_lines
), k AS (
  SELECT source_file, line_no, len(f) >= 8 AS ok,
    f[1] IN ('Moving Traffic Violation', 'Other', 'Road Traffic Collision', 'Suspicion of Alcohol')
      AND f[4] IN ('Weekday', 'Weekend')
      AND f[5] IN ('12am-4am', '4am-8am', '8am-12pm', '12pm-4pm', '4pm-8pm', '8pm-12pm')
      AND f[7] IN ('16-19', '20-24', '25-29', '30-39', '40-49', '50-59', '60-69', '70-98', 'Other')
      AND f[8] IN ('Male', 'Female', 'Unknown') AS known
  FROM s
)
SELECT source_file, count(*) FILTER (WHERE ok) AS loaded, count(*) FILTER (WHERE NOT ok) AS rejected,
  count(*) FILTER (WHERE ok AND NOT known) AS with_unknown,
  greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (WHERE line_no > 0) AS missing
FROM k GROUP BY source_file
