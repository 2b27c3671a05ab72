SELECT user_id, post_id, action, time, gender, age, country, city, os, source, exp_group,
       CAST(timezone('UTC', time) AS DATE) AS event_date,
       coalesce(user_id IS NOT NULL AND time IS NOT NULL
                AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'
                AND action IN ('view', 'like'), false) AS valid
FROM feed_actions
