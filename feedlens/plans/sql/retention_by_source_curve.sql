WITH f AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
firsts AS (
  SELECT user_id, day AS cohort_date, source FROM f
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS FIRST) = 1),
ud AS (SELECT DISTINCT user_id, day FROM f),
last AS (SELECT max(day) AS last_day FROM f),
starts AS (SELECT source, min(cohort_date) AS c0 FROM firsts GROUP BY source),
spine AS (
  SELECT s.source, CAST(g.n AS INTEGER) AS day_number
  FROM starts s, last, generate_series(0, datediff('day', s.c0, last.last_day)) g(n)),
risk AS (
  SELECT sp.source, sp.day_number,
         (SELECT count(*) FROM firsts x, last l WHERE x.source IS NOT DISTINCT FROM sp.source
            AND x.cohort_date + sp.day_number <= l.last_day) AS at_risk
  FROM spine sp),
act AS (
  SELECT x.source, datediff('day', x.cohort_date, ud.day) AS day_number, count(*) AS active
  FROM ud JOIN firsts x USING (user_id) GROUP BY ALL)
SELECT r.source, r.day_number, r.at_risk, coalesce(a.active, 0) AS active,
       CAST(coalesce(a.active, 0) AS DOUBLE) / nullif(r.at_risk, 0) AS retention
FROM risk r LEFT JOIN act a ON r.source IS NOT DISTINCT FROM a.source AND r.day_number = a.day_number
