WITH m AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS event_date FROM message_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
s AS (
  SELECT event_date, user_id, count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
  FROM m GROUP BY event_date, user_id),
r AS (
  SELECT event_date, receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM m WHERE receiver_id IS NOT NULL GROUP BY event_date, receiver_id)
SELECT coalesce(s.event_date, r.event_date) AS event_date, coalesce(s.user_id, r.user_id) AS user_id,
       coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
FROM s FULL OUTER JOIN r ON s.event_date = r.event_date AND s.user_id = r.user_id
