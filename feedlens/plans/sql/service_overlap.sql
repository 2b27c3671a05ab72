WITH f AS (
  SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS day, user_id FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
m AS (
  SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS day, user_id FROM message_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
u AS (
  SELECT coalesce(f.day, m.day) AS day, coalesce(f.user_id, m.user_id) AS user_id,
         f.user_id IS NOT NULL AS in_feed, m.user_id IS NOT NULL AS in_msg
  FROM f FULL OUTER JOIN m ON f.day = m.day AND f.user_id = m.user_id)
SELECT day,
       count(*) FILTER (WHERE in_feed AND NOT in_msg) AS feed_only,
       count(*) FILTER (WHERE in_msg AND NOT in_feed) AS messenger_only,
       count(*) FILTER (WHERE in_feed AND in_msg) AS both,
       count(*) AS total
FROM u GROUP BY day
