WITH m AS (
  SELECT *, to_timestamp(floor(epoch(time) / 900) * 900) AS ts FROM message_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01')
SELECT ts, CAST(timezone('UTC', ts) AS DATE) AS date, strftime(timezone('UTC', ts), '%H:%M') AS hm,
       count(DISTINCT user_id) AS users, count(*) AS messages
FROM m GROUP BY ts
