WITH f AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS day,
         strftime(timezone('UTC', to_timestamp(floor(epoch(time) / 3600) * 3600)), '%H:%M') AS slot
  FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) IN (DATE '2025-04-19', DATE '2025-04-18'))
SELECT slot, count(DISTINCT user_id) FILTER (WHERE day = DATE '2025-04-19') AS users_day,
       count(DISTINCT user_id) FILTER (WHERE day = DATE '2025-04-18') AS users_baseline,
       count(DISTINCT user_id) FILTER (WHERE day = DATE '2025-04-19')
         - count(DISTINCT user_id) FILTER (WHERE day = DATE '2025-04-18') AS diff
FROM f GROUP BY slot
