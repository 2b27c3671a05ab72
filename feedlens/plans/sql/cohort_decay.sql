WITH f AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
firsts AS (
  SELECT user_id, day AS cohort_date, source FROM f
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS FIRST) = 1),
ud AS (SELECT DISTINCT user_id, day FROM f),
last AS (SELECT max(day) AS last_day FROM f),
members AS (SELECT user_id FROM firsts WHERE cohort_date = DATE '2025-03-27' AND source = 'ads'),
size AS (SELECT count(*) AS cohort_size FROM members),
spine AS (
  SELECT CAST(g.n AS INTEGER) AS day_number, DATE '2025-03-27' + CAST(g.n AS INTEGER) AS day, size.cohort_size
  FROM size, last, generate_series(0, datediff('day', DATE '2025-03-27', last.last_day)) g(n)
  WHERE size.cohort_size > 0),
surv AS (
  SELECT datediff('day', DATE '2025-03-27', day) AS day_number, count(*) AS survivors
  FROM ud JOIN members USING (user_id) WHERE day >= DATE '2025-03-27' GROUP BY 1)
SELECT s.day_number, s.day, s.cohort_size, coalesce(v.survivors, 0) AS survivors,
       1 - CAST(coalesce(v.survivors, 0) AS DOUBLE) / s.cohort_size AS lost_share
FROM spine s LEFT JOIN surv v ON s.day_number = v.day_number
