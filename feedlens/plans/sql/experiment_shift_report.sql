WITH arms AS (
  SELECT exp_id, start_date, end_date, control_group AS exp_group FROM experiments
  UNION
  SELECT exp_id, start_date, end_date, treatment_group FROM experiments),
f AS (
  SELECT user_id, exp_group, action, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
sums AS (
  SELECT a.exp_id, a.exp_group, f.user_id,
         CAST(count(*) FILTER (WHERE action = 'like' AND day >= start_date) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE action = 'view' AND day >= start_date), 0) AS during,
         CAST(count(*) FILTER (WHERE action = 'like' AND day < start_date) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE action = 'view' AND day < start_date), 0) AS earlier
  FROM f JOIN arms a ON f.exp_group = a.exp_group
    AND f.day BETWEEN a.start_date - CAST(a.end_date - a.start_date + 1 AS INTEGER) AND a.end_date
  GROUP BY a.exp_id, a.exp_group, f.user_id),
d AS (SELECT exp_id, exp_group, during - earlier AS delta FROM sums WHERE during - earlier IS NOT NULL)
SELECT a.exp_id, a.exp_group, count(delta) AS users, count(*) FILTER (WHERE delta > 0) AS rose,
       count(*) FILTER (WHERE delta < 0) AS fell, count(*) FILTER (WHERE delta = 0) AS same,
       avg(delta) AS mean_delta, stddev_samp(delta) AS sd_delta
FROM arms a LEFT JOIN d ON a.exp_id = d.exp_id AND a.exp_group = d.exp_group
GROUP BY a.exp_id, a.exp_group
