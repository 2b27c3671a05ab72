WITH f AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) IN (DATE '2025-04-19', DATE '2025-04-18')),
s AS (
  SELECT user_id, day, 'os' AS dimension, os AS dimension_value FROM f UNION ALL
  SELECT user_id, day, 'country', country FROM f UNION ALL
  SELECT user_id, day, 'city', city FROM f),
pu AS (
  SELECT dimension, dimension_value, user_id, bool_or(day = DATE '2025-04-18') AS b, bool_or(day = DATE '2025-04-19') AS d
  FROM s GROUP BY ALL),
c AS (
  SELECT dimension, dimension_value, count(*) FILTER (WHERE b) AS users_baseline, count(*) FILTER (WHERE d) AS users_day,
         count(*) FILTER (WHERE b AND d) AS retained
  FROM pu GROUP BY ALL)
SELECT dimension, dimension_value, users_baseline, users_day, retained, users_baseline - retained AS lost,
       users_day - users_baseline AS net,
       CAST(rank() OVER (PARTITION BY dimension ORDER BY users_baseline - retained DESC) AS INTEGER) AS rank
FROM c
