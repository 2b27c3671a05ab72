WITH f AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
firsts AS (
  SELECT user_id, day AS cohort_date, source FROM f
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS FIRST) = 1),
ud AS (SELECT DISTINCT user_id, day FROM f),
last AS (SELECT max(day) AS last_day FROM f),
act AS (
  SELECT source, cohort_date, datediff('day', cohort_date, day) AS day_number, count(*) AS active_users
  FROM ud JOIN firsts USING (user_id) GROUP BY ALL),
sizes AS (SELECT source, cohort_date, count(*) AS cohort_size FROM firsts GROUP BY ALL),
ret AS (
  SELECT a.source, a.cohort_date, CAST(a.day_number AS INTEGER) AS day_number, s.cohort_size, a.active_users,
         CAST(a.active_users AS DOUBLE) / s.cohort_size AS retention
  FROM act a JOIN sizes s ON a.source IS NOT DISTINCT FROM s.source AND a.cohort_date = s.cohort_date),
spine AS (
  SELECT c.cohort_date, CAST(g.n AS INTEGER) AS day_number
  FROM (SELECT DISTINCT cohort_date FROM sizes WHERE source IN ('organic', 'ads')) c, last,
       generate_series(0, datediff('day', c.cohort_date, last.last_day)) g(n)),
cell AS (
  SELECT sp.cohort_date, sp.day_number,
    CASE WHEN so.cohort_size IS NULL THEN NULL
         ELSE CAST(coalesce(ro.active_users, 0) AS DOUBLE) / so.cohort_size END AS retention_organic,
    CASE WHEN sa.cohort_size IS NULL THEN NULL
         ELSE CAST(coalesce(ra.active_users, 0) AS DOUBLE) / sa.cohort_size END AS retention_ads
  FROM spine sp
  LEFT JOIN sizes so ON so.source = 'organic' AND so.cohort_date = sp.cohort_date
  LEFT JOIN sizes sa ON sa.source = 'ads' AND sa.cohort_date = sp.cohort_date
  LEFT JOIN ret ro ON ro.source = 'organic' AND ro.cohort_date = sp.cohort_date AND ro.day_number = sp.day_number
  LEFT JOIN ret ra ON ra.source = 'ads' AND ra.cohort_date = sp.cohort_date AND ra.day_number = sp.day_number)
SELECT cohort_date, day_number, retention_organic, retention_ads, retention_organic - retention_ads AS gap FROM cell
