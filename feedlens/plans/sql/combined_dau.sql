WITH a AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'
  UNION ALL
  SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id FROM message_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01')
SELECT day, count(DISTINCT user_id) AS dau FROM a
WHERE day < DATE '2025-04-28' GROUP BY day
