WITH f AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01')
SELECT day, count(*) AS events, count(DISTINCT user_id) AS users,
       CAST(count(*) AS DOUBLE) / count(DISTINCT user_id) AS actions_per_user
FROM f GROUP BY day
