WITH f AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS event_date FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01')
SELECT event_date, user_id, gender, os, age,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
FROM f GROUP BY event_date, user_id, gender, os, age
