WITH f AS (
  SELECT user_id, source, time, CAST(date_trunc('week', CAST(timezone('UTC', time) AS DATE)) AS DATE) AS week
  FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
u AS (
  SELECT user_id, source, week AS first_week FROM f
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS LAST) = 1),
a AS (SELECT DISTINCT user_id, week FROM f),
here AS (
  SELECT a.week, u.source, 1 AS active, CAST(a.week = u.first_week AS INTEGER) AS new_users,
         CAST(p.user_id IS NOT NULL AS INTEGER) AS retained,
         CAST(p.user_id IS NULL AND a.week > u.first_week AS INTEGER) AS returned, 0 AS lost
  FROM a JOIN u USING (user_id) LEFT JOIN a p ON p.user_id = a.user_id AND p.week = a.week - 7),
gone AS (
  SELECT a.week + 7 AS week, u.source, 0 AS active, 0 AS new_users, 0 AS retained, 0 AS returned, 1 AS lost
  FROM a JOIN u USING (user_id) LEFT JOIN a n ON n.user_id = a.user_id AND n.week = a.week + 7
  WHERE n.user_id IS NULL)
SELECT CAST(week AS DATE) AS week, source, CAST(sum(active) AS BIGINT) AS active, CAST(sum(new_users) AS BIGINT) AS new_users,
       CAST(sum(retained) AS BIGINT) AS retained, CAST(sum(returned) AS BIGINT) AS returned, CAST(sum(lost) AS BIGINT) AS lost
FROM (SELECT * FROM here UNION ALL SELECT * FROM gone)
WHERE week + 6 < DATE '2025-04-28' GROUP BY week, source
