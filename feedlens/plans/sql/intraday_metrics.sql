WITH f AS (
  SELECT to_timestamp(floor(epoch(time) / 900) * 900) AS ts, count(DISTINCT user_id) AS feed_users,
         CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
  FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01' GROUP BY 1),
m AS (
  SELECT to_timestamp(floor(epoch(time) / 900) * 900) AS ts, count(DISTINCT user_id) AS messenger_users,
         count(*) AS messages
  FROM message_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01' GROUP BY 1)
SELECT f.ts, CAST(timezone('UTC', f.ts) AS DATE) AS date, strftime(timezone('UTC', f.ts), '%H:%M') AS hm,
       feed_users, messenger_users, likes, views,
       round_even(CAST(likes AS DOUBLE) / nullif(views, 0), 3) AS ctr, messages
FROM f JOIN m ON f.ts = m.ts
