WITH f AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
firsts AS (
  SELECT user_id, day AS cohort_date, source FROM f
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS FIRST) = 1),
ud AS (SELECT DISTINCT user_id, day FROM f),
last AS (SELECT max(day) AS last_day FROM f)
SELECT cohort_date AS day, source, count(*) AS new_users FROM firsts GROUP BY ALL
