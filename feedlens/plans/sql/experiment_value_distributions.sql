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
g AS (
  SELECT exp_id, arm, CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS ctr FROM units GROUP BY exp_id, arm),
v AS (
  SELECT u.exp_id, 'smoothed_ctr' AS metric, u.exp_group, (u.likes + 5 * g.ctr) / (u.views + 5) AS value
  FROM units u JOIN g ON u.exp_id = g.exp_id AND u.arm = g.arm
  UNION ALL
  SELECT u.exp_id, 'linearized_likes', u.exp_group, u.likes - g.ctr * u.views
  FROM units u JOIN g ON u.exp_id = g.exp_id AND g.arm = 'control'),
r AS (SELECT exp_id, metric, min(value) AS lo, max(value) AS hi FROM v GROUP BY exp_id, metric),
b AS (
  SELECT v.exp_id, v.metric, v.exp_group, r.lo, (r.hi - r.lo) / 20 AS width,
         CAST(CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor((v.value - r.lo) / ((r.hi - r.lo) / 20)), 19) END AS INTEGER) AS bin
  FROM v JOIN r ON v.exp_id = r.exp_id AND v.metric = r.metric WHERE v.value IS NOT NULL)
SELECT exp_id, metric, exp_group, bin, lo + bin * width AS bin_lo, lo + bin * width + width AS bin_hi, count(*) AS users
FROM b GROUP BY exp_id, metric, exp_group, bin, lo, width
