WITH f AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
d AS (
  SELECT day, CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
         CAST(count(*) AS DOUBLE) / count(DISTINCT user_id) AS actions_per_user,
         CAST(count(DISTINCT user_id) AS DOUBLE) AS dau,
         CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes,
         CAST(count(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views
  FROM f GROUP BY day),
l AS (
  SELECT day, 'ctr' AS metric, ctr AS value FROM d UNION ALL
  SELECT day, 'actions_per_user', actions_per_user FROM d UNION ALL
  SELECT day, 'dau', dau FROM d UNION ALL
  SELECT day, 'likes', likes FROM d UNION ALL
  SELECT day, 'views', views FROM d)
SELECT c.campaign_id, l.metric, l.day, CASE WHEN l.day < c.start_date THEN 'pre' ELSE 'post' END AS period, l.value
FROM l JOIN campaigns c ON l.day <= c.end_date
