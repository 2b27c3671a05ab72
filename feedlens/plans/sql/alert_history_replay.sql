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
    lag(value) OVER ord AS previous
  FROM long
  WINDOW prev AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         ord AS (PARTITION BY metric ORDER BY ts)),
raw AS (SELECT *, q75 + 4 * (q75 - q25) AS raw_up, q25 - 4 * (q75 - q25) AS raw_low FROM q),
b AS (
  SELECT *, avg(raw_up) OVER sm AS up, avg(raw_low) OVER sm AS low
  FROM raw WINDOW sm AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT metric, ts, value, low, up, coalesce(value < low OR value > up, false) AS is_alert,
       CASE WHEN previous <> 0 THEN abs(1 - value / previous) END AS deviation
FROM b WHERE low IS NOT NULL AND up IS NOT NULL
