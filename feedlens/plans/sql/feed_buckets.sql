WITH f AS (
  SELECT *, to_timestamp(floor(epoch(time) / 900) * 900) AS ts FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01')
SELECT ts, CAST(timezone('UTC', ts) AS DATE) AS date, strftime(timezone('UTC', ts), '%H:%M') AS hm,
       count(DISTINCT user_id) AS users,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       round_even(CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0), 3) AS ctr
FROM f GROUP BY ts
