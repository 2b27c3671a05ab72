WITH arms AS (
  SELECT exp_id, kind, start_date, end_date, control_group AS exp_group, 'control' AS arm FROM experiments
  UNION ALL
  SELECT exp_id, kind, start_date, end_date, treatment_group AS exp_group, 'treatment' AS arm FROM experiments),
f AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
units AS (
  SELECT a.exp_id, a.kind, a.exp_group, a.arm, f.user_id,
         CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
  FROM f JOIN arms a ON f.exp_group = a.exp_group AND f.day BETWEEN a.start_date AND a.end_date
  GROUP BY a.exp_id, a.kind, a.exp_group, a.arm, f.user_id),
u AS (SELECT *, CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr FROM units)
SELECT exp_id, exp_group, count(*) AS users, count(ctr) AS users_with_ctr FROM u GROUP BY exp_id, exp_group
