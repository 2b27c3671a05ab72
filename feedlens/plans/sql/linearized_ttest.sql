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
u AS (SELECT *, CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr FROM units),
gc AS (SELECT exp_id, CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS control_ctr FROM u
       WHERE arm = 'control' GROUP BY exp_id),
lin AS (SELECT u.*, gc.control_ctr, u.likes - gc.control_ctr * u.views AS lin_likes
        FROM u LEFT JOIN gc ON u.exp_id = gc.exp_id),
w_m AS (
  SELECT exp_id,
         count(lin_likes) FILTER (WHERE arm = 'control') AS n_c, count(lin_likes) FILTER (WHERE arm = 'treatment') AS n_t,
         avg(lin_likes) FILTER (WHERE arm = 'control') AS m_c, avg(lin_likes) FILTER (WHERE arm = 'treatment') AS m_t,
         var_samp(lin_likes) FILTER (WHERE arm = 'control') / count(lin_likes) FILTER (WHERE arm = 'control') AS s_c,
         var_samp(lin_likes) FILTER (WHERE arm = 'treatment') / count(lin_likes) FILTER (WHERE arm = 'treatment') AS s_t
  FROM lin GROUP BY exp_id),
w_t AS (
  SELECT *, CASE WHEN n_c > 0 AND n_t > 0 THEN m_t - m_c END AS effect,
         CASE WHEN n_c >= 2 AND n_t >= 2 AND s_c + s_t > 0 THEN (m_c - m_t) / sqrt(s_c + s_t) END AS t,
         CASE WHEN n_c >= 2 AND n_t >= 2 AND s_c + s_t > 0
              THEN (s_c + s_t) ^ 2 / (s_c ^ 2 / (n_c - 1) + s_t ^ 2 / (n_t - 1)) END AS df
  FROM w_m),
w_i AS (
  SELECT w.exp_id, (abs(w.t) / 2000 / 3) * sum(
           (CASE WHEN k = 0 OR k = 2000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END)
           * exp(lgamma((w.df + 1) / 2) - lgamma(w.df / 2) - 0.5 * ln(w.df * pi())
                 - (w.df + 1) / 2 * ln(1 + (k * abs(w.t) / 2000) ^ 2 / w.df))) AS half
  FROM w_t w CROSS JOIN range(0, 2001) r(k) WHERE w.t IS NOT NULL GROUP BY w.exp_id, w.t, w.df),
w AS (
  SELECT w.*, CASE WHEN w.t IS NOT NULL THEN greatest(0.0, least(1.0, 1 - 2 * i.half)) END AS p_value
  FROM w_t w LEFT JOIN w_i i ON w.exp_id = i.exp_id)
SELECT e.exp_id, gc.control_ctr, coalesce(n_c, 0) AS n_control, coalesce(n_t, 0) AS n_treatment, effect, t, df, p_value
FROM experiments e LEFT JOIN gc ON e.exp_id = gc.exp_id LEFT JOIN w ON e.exp_id = w.exp_id
