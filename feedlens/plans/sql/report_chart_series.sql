WITH f AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
k AS (SELECT day, count(DISTINCT user_id) AS dau,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM f WHERE day BETWEEN DATE '2025-04-21' AND DATE '2025-04-27' GROUP BY day),
c AS (
  SELECT 1 AS chart, 'dau' AS metric, day, CAST(dau AS DOUBLE) AS value FROM k
  UNION ALL SELECT 2, 'likes', day, CAST(likes AS DOUBLE) FROM k
  UNION ALL SELECT 3, 'views', day, CAST(views AS DOUBLE) FROM k
  UNION ALL SELECT 4, 'ctr', day, ctr FROM k)
SELECT chart, metric, CAST(row_number() OVER (PARTITION BY chart ORDER BY day) AS INTEGER) AS position, day, value
FROM c ORDER BY chart, position
