WITH f AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
firsts AS (
  SELECT user_id, day AS cohort_date, source FROM f
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS FIRST) = 1),
ud AS (SELECT DISTINCT user_id, day FROM f),
last AS (SELECT max(day) AS last_day FROM f),
ads AS (SELECT campaign_id, start_date, end_date FROM campaigns WHERE kind = 'ads'),
members AS (
  SELECT a.campaign_id, a.start_date, x.user_id FROM firsts x JOIN ads a
  ON x.cohort_date BETWEEN a.start_date AND a.end_date WHERE x.source = 'ads'),
sizes AS (SELECT campaign_id, count(*) AS cohort_size FROM members GROUP BY campaign_id),
spine AS (
  SELECT a.campaign_id, CAST(g.n AS INTEGER) AS day_number, a.start_date + CAST(g.n AS INTEGER) AS day
  FROM ads a, last, generate_series(0, 14) g(n) WHERE a.start_date + CAST(g.n AS INTEGER) <= last.last_day),
back AS (
  SELECT m.campaign_id, datediff('day', m.start_date, ud.day) AS day_number, count(DISTINCT m.user_id) AS returning
  FROM members m JOIN ud USING (user_id) GROUP BY ALL)
SELECT s.campaign_id, s.day_number, s.day, coalesce(z.cohort_size, 0) AS cohort_size,
       coalesce(b.returning, 0) AS returning,
       CAST(coalesce(b.returning, 0) AS DOUBLE) / nullif(coalesce(z.cohort_size, 0), 0) AS share
FROM spine s LEFT JOIN sizes z ON s.campaign_id = z.campaign_id
LEFT JOIN back b ON s.campaign_id = b.campaign_id AND s.day_number = b.day_number
