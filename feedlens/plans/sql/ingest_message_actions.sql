SELECT user_id, receiver_id, time, source, exp_group, gender, age, country, city, os,
       CAST(timezone('UTC', time) AS DATE) AS event_date,
       coalesce(user_id IS NOT NULL AND time IS NOT NULL
                AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01', false) AS valid
FROM message_actions
