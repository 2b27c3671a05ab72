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
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01' GROUP BY 1),
span AS (SELECT min(ts) AS lo, max(ts) AS hi FROM (SELECT ts FROM f UNION ALL SELECT ts FROM m)),
spine AS (SELECT g.ts FROM span, generate_series(span.lo, span.hi, INTERVAL 15 MINUTE) g(ts))
SELECT s.ts, CAST(timezone('UTC', s.ts) AS DATE) AS date, strftime(timezone('UTC', s.ts), '%H:%M') AS hm,
       coalesce(feed_users, 0) AS feed_users, coalesce(messenger_users, 0) AS messenger_users,
       coalesce(likes, 0) AS likes, coalesce(views, 0) AS views,
       round_even(CAST(coalesce(likes, 0) AS DOUBLE) / nullif(coalesce(views, 0), 0), 3) AS ctr,
       coalesce(messages, 0) AS messages
FROM spine s LEFT JOIN f ON s.ts = f.ts LEFT JOIN m ON s.ts = m.ts
