WITH f AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
firsts AS (
  SELECT user_id, CAST(date_trunc('week', day) AS DATE) AS cohort_date, source FROM f
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS FIRST) = 1),
uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', day) AS DATE) AS week FROM f),
act AS (
  SELECT source, cohort_date, CAST(datediff('day', cohort_date, week) / 7 AS INTEGER) AS day_number,
         count(*) AS active_users
  FROM uw JOIN firsts USING (user_id) GROUP BY ALL),
sizes AS (SELECT source, cohort_date, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT a.source, a.cohort_date, a.day_number, s.cohort_size, a.active_users,
       CAST(a.active_users AS DOUBLE) / s.cohort_size AS retention
FROM act a JOIN sizes s ON a.source IS NOT DISTINCT FROM s.source AND a.cohort_date = s.cohort_date
