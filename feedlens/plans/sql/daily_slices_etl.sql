WITH f AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, user_id, gender, os, age,
         CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
  FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'
  GROUP BY 1, 2, 3, 4, 5),
m AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS event_date FROM message_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
s AS (
  SELECT event_date, user_id, count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
  FROM m GROUP BY event_date, user_id),
r AS (
  SELECT event_date, receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM m WHERE receiver_id IS NOT NULL GROUP BY event_date, receiver_id),
units AS (
  SELECT f.event_date, gender, os, age, likes, views, messages_sent, users_sent,
         coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
  FROM f JOIN s ON f.event_date = s.event_date AND f.user_id = s.user_id
  LEFT JOIN r ON f.event_date = r.event_date AND f.user_id = r.user_id
  WHERE gender IS NOT NULL AND os IS NOT NULL AND age IS NOT NULL AND f.event_date = DATE '2025-04-27'),
stacked AS (
  SELECT event_date, 'gender' AS dimension, CAST(gender AS VARCHAR) AS dimension_value, * EXCLUDE (event_date) FROM units
  UNION ALL
  SELECT event_date, 'os', os, * EXCLUDE (event_date) FROM units
  UNION ALL
  SELECT event_date, 'age', CAST(age AS VARCHAR), * EXCLUDE (event_date) FROM units)
SELECT event_date, dimension, dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM stacked GROUP BY event_date, dimension, dimension_value
