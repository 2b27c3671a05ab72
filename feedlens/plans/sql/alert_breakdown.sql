WITH f AS (
  SELECT to_timestamp(floor(epoch(time) / 900) * 900) AS ts, count(DISTINCT user_id) AS feed_users,
         CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
  FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'
  GROUP BY ALL),
m AS (
  SELECT to_timestamp(floor(epoch(time) / 900) * 900) AS ts, count(DISTINCT user_id) AS messenger_users,
         count(*) AS messages
  FROM message_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'
  GROUP BY ALL),
wide AS (
  SELECT f.ts, CAST(feed_users AS DOUBLE) AS feed_users, CAST(likes AS DOUBLE) AS likes,
         CAST(views AS DOUBLE) AS views, round_even(CAST(likes AS DOUBLE) / nullif(views, 0), 3) AS ctr,
         CAST(messages AS DOUBLE) AS messages, CAST(messenger_users AS DOUBLE) AS messenger_users
  FROM f JOIN m ON f.ts = m.ts),
long AS (
  SELECT ts, 'feed_users' AS metric, feed_users AS value FROM wide UNION ALL
  SELECT ts, 'likes', likes FROM wide UNION ALL
  SELECT ts, 'views', views FROM wide UNION ALL
  SELECT ts, 'ctr', ctr FROM wide UNION ALL
  SELECT ts, 'messages', messages FROM wide UNION ALL
  SELECT ts, 'messenger_users', messenger_users FROM wide),
q AS (
  SELECT *,
    CASE WHEN count(value) OVER prev = 5 THEN quantile_cont(value, 0.25) OVER prev END AS q25,
    CASE WHEN count(value) OVER prev = 5 THEN quantile_cont(value, 0.75) OVER prev END AS q75,
    lag(ts) OVER ord AS earlier
  FROM long
  WINDOW prev AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         ord AS (PARTITION BY metric ORDER BY ts)),
raw AS (SELECT *, q75 + 4 * (q75 - q25) AS raw_up, q25 - 4 * (q75 - q25) AS raw_low FROM q),
b AS (
  SELECT *, avg(raw_up) OVER sm AS up, avg(raw_low) OVER sm AS low
  FROM raw WINDOW sm AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
alerts AS (
  SELECT metric, ts, earlier FROM b WHERE low IS NOT NULL AND up IS NOT NULL AND (value < low OR value > up)),
rows_of AS (
  SELECT to_timestamp(floor(epoch(time) / 900) * 900) AS bucket, user_id, action, 'feed' AS log, os, country, city
  FROM feed_actions WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'
  UNION ALL
  SELECT to_timestamp(floor(epoch(time) / 900) * 900), user_id, NULL, 'message', os, country, city
  FROM message_actions WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
seen AS (
  SELECT bucket, user_id, action, log, 'os' AS dimension, os AS dimension_value FROM rows_of UNION ALL
  SELECT bucket, user_id, action, log, 'country', country FROM rows_of UNION ALL
  SELECT bucket, user_id, action, log, 'city', city FROM rows_of),
sides AS (
  SELECT a.metric, a.ts, s.dimension, s.dimension_value, s.bucket = a.ts AS is_now, count(*) AS n,
         count(DISTINCT user_id) AS users, count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM alerts a JOIN seen s ON s.bucket IN (a.ts, a.earlier)
    AND s.log = CASE WHEN a.metric IN ('messages', 'messenger_users') THEN 'message' ELSE 'feed' END
  GROUP BY ALL),
valued AS (
  SELECT *, CASE metric WHEN 'likes' THEN likes WHEN 'views' THEN views WHEN 'messages' THEN n
                        WHEN 'ctr' THEN round_even(CAST(likes AS DOUBLE) / nullif(views, 0), 3) ELSE users END AS v
  FROM sides),
pairs AS (
  SELECT metric, ts, dimension, dimension_value, CAST(max(v) FILTER (WHERE is_now) AS DOUBLE) AS now_v,
         CAST(max(v) FILTER (WHERE NOT is_now) AS DOUBLE) AS earlier_v
  FROM valued GROUP BY ALL),
filled AS (
  SELECT metric, ts, dimension, dimension_value,
         CASE WHEN metric = 'ctr' THEN now_v ELSE coalesce(now_v, 0) END AS value,
         CASE WHEN metric = 'ctr' THEN earlier_v ELSE coalesce(earlier_v, 0) END AS previous
  FROM pairs)
SELECT *, round(value - previous, 3) AS change,
       rank() OVER (PARTITION BY metric, ts, dimension ORDER BY abs(round(value - previous, 3)) DESC NULLS LAST) AS rank
FROM filled
