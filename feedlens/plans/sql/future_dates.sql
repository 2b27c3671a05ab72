WITH a AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'
  UNION ALL
  SELECT CAST(timezone('UTC', time) AS DATE) AS day FROM message_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
l AS (SELECT max(day) AS last_day FROM a WHERE day < DATE '2025-04-28')
SELECT CAST(g.h AS INTEGER) AS h, last_day + CAST(g.h AS INTEGER) AS day FROM l, generate_series(1, 30) g(h)
WHERE last_day IS NOT NULL
