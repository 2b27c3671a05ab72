WITH a AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'
  UNION ALL
  SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id FROM message_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
s AS (SELECT day, CAST(count(DISTINCT user_id) AS DOUBLE) AS y FROM a WHERE day < DATE '2025-04-28' GROUP BY day),
train AS (SELECT * FROM s WHERE day < DATE '2025-03-29'),
hold AS (SELECT * FROM s WHERE day >= DATE '2025-03-29'),
scale AS (
  SELECT avg((t.y - p.y) ^ 2) AS scale FROM train t JOIN train p ON p.day = t.day - 1),
naive AS (SELECT y AS fc FROM train ORDER BY day DESC LIMIT 1),
lastweek AS (SELECT day, y FROM train ORDER BY day DESC LIMIT 7),
err AS (
  SELECT count(*) AS holdout_days,
         avg((h.y - (SELECT fc FROM naive)) ^ 2) AS mse_naive,
         avg((h.y - (SELECT w.y FROM lastweek w WHERE dayofweek(w.day) = dayofweek(h.day))) ^ 2) AS mse_seasonal
  FROM hold h)
SELECT 'naive' AS method, holdout_days, sqrt(mse_naive / scale) AS rmsse FROM err, scale
UNION ALL
SELECT 'seasonal_naive', holdout_days, sqrt(mse_seasonal / scale) FROM err, scale
