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
wl_m AS (
  SELECT exp_id,
         count(lin_likes) FILTER (WHERE arm = 'control') AS n_c, count(lin_likes) FILTER (WHERE arm = 'treatment') AS n_t,
         avg(lin_likes) FILTER (WHERE arm = 'control') AS m_c, avg(lin_likes) FILTER (WHERE arm = 'treatment') AS m_t,
         var_samp(lin_likes) FILTER (WHERE arm = 'control') / count(lin_likes) FILTER (WHERE arm = 'control') AS s_c,
         var_samp(lin_likes) FILTER (WHERE arm = 'treatment') / count(lin_likes) FILTER (WHERE arm = 'treatment') AS s_t
  FROM lin GROUP BY exp_id),
wl_t AS (
  SELECT *, CASE WHEN n_c > 0 AND n_t > 0 THEN m_t - m_c END AS effect,
         CASE WHEN n_c >= 2 AND n_t >= 2 AND s_c + s_t > 0 THEN (m_c - m_t) / sqrt(s_c + s_t) END AS t,
         CASE WHEN n_c >= 2 AND n_t >= 2 AND s_c + s_t > 0
              THEN (s_c + s_t) ^ 2 / (s_c ^ 2 / (n_c - 1) + s_t ^ 2 / (n_t - 1)) END AS df
  FROM wl_m),
wl_i AS (
  SELECT w.exp_id, (abs(w.t) / 2000 / 3) * sum(
           (CASE WHEN k = 0 OR k = 2000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END)
           * exp(lgamma((w.df + 1) / 2) - lgamma(w.df / 2) - 0.5 * ln(w.df * pi())
                 - (w.df + 1) / 2 * ln(1 + (k * abs(w.t) / 2000) ^ 2 / w.df))) AS half
  FROM wl_t w CROSS JOIN range(0, 2001) r(k) WHERE w.t IS NOT NULL GROUP BY w.exp_id, w.t, w.df),
wl AS (
  SELECT w.*, CASE WHEN w.t IS NOT NULL THEN greatest(0.0, least(1.0, 1 - 2 * i.half)) END AS p_value
  FROM wl_t w LEFT JOIN wl_i i ON w.exp_id = i.exp_id),
wc_m AS (
  SELECT exp_id,
         count(ctr) FILTER (WHERE arm = 'control') AS n_c, count(ctr) FILTER (WHERE arm = 'treatment') AS n_t,
         avg(ctr) FILTER (WHERE arm = 'control') AS m_c, avg(ctr) FILTER (WHERE arm = 'treatment') AS m_t,
         var_samp(ctr) FILTER (WHERE arm = 'control') / count(ctr) FILTER (WHERE arm = 'control') AS s_c,
         var_samp(ctr) FILTER (WHERE arm = 'treatment') / count(ctr) FILTER (WHERE arm = 'treatment') AS s_t
  FROM u GROUP BY exp_id),
wc_t AS (
  SELECT *, CASE WHEN n_c > 0 AND n_t > 0 THEN m_t - m_c END AS effect,
         CASE WHEN n_c >= 2 AND n_t >= 2 AND s_c + s_t > 0 THEN (m_c - m_t) / sqrt(s_c + s_t) END AS t,
         CASE WHEN n_c >= 2 AND n_t >= 2 AND s_c + s_t > 0
              THEN (s_c + s_t) ^ 2 / (s_c ^ 2 / (n_c - 1) + s_t ^ 2 / (n_t - 1)) END AS df
  FROM wc_m),
wc_i AS (
  SELECT w.exp_id, (abs(w.t) / 2000 / 3) * sum(
           (CASE WHEN k = 0 OR k = 2000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END)
           * exp(lgamma((w.df + 1) / 2) - lgamma(w.df / 2) - 0.5 * ln(w.df * pi())
                 - (w.df + 1) / 2 * ln(1 + (k * abs(w.t) / 2000) ^ 2 / w.df))) AS half
  FROM wc_t w CROSS JOIN range(0, 2001) r(k) WHERE w.t IS NOT NULL GROUP BY w.exp_id, w.t, w.df),
wc AS (
  SELECT w.*, CASE WHEN w.t IS NOT NULL THEN greatest(0.0, least(1.0, 1 - 2 * i.half)) END AS p_value
  FROM wc_t w LEFT JOIN wc_i i ON w.exp_id = i.exp_id),
mw_u AS (
  SELECT c.exp_id, sum(CASE WHEN c.ctr > t.ctr THEN 1.0 WHEN c.ctr = t.ctr THEN 0.5 ELSE 0.0 END) AS u
  FROM u c JOIN u t ON c.exp_id = t.exp_id AND c.arm = 'control' AND t.arm = 'treatment'
  WHERE c.ctr IS NOT NULL AND t.ctr IS NOT NULL GROUP BY c.exp_id),
mw_ties AS (
  SELECT exp_id, sum(CAST(c AS DOUBLE) ^ 3 - c) AS ties FROM (
    SELECT exp_id, ctr, count(*) AS c FROM u WHERE ctr IS NOT NULL GROUP BY exp_id, ctr) GROUP BY exp_id),
mw_n AS (
  SELECT exp_id, CAST(count(ctr) FILTER (WHERE arm = 'control') AS DOUBLE) AS n1,
         CAST(count(ctr) FILTER (WHERE arm = 'treatment') AS DOUBLE) AS n2 FROM u GROUP BY exp_id),
mw_z AS (
  SELECT n.exp_id, n.n1, n.n2, uu.u,
         CASE WHEN n1 > 0 AND n2 > 0 AND n1 + n2 > 1
                   AND n1 * n2 / 12 * (n1 + n2 + 1 - ties / ((n1 + n2) * (n1 + n2 - 1))) > 0
              THEN (abs(uu.u - n1 * n2 / 2) - 0.5)
                   / sqrt(n1 * n2 / 12 * (n1 + n2 + 1 - ties / ((n1 + n2) * (n1 + n2 - 1)))) END AS z
  FROM mw_n n LEFT JOIN mw_u uu ON n.exp_id = uu.exp_id LEFT JOIN mw_ties tt ON n.exp_id = tt.exp_id),
mw_i AS (
  SELECT zz.exp_id, (zz.z / 2000 / 3) * sum(
           (CASE WHEN k = 0 OR k = 2000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END)
           * exp(-0.5 * (k * zz.z / 2000) ^ 2) / sqrt(2 * pi())) AS half
  FROM mw_z zz CROSS JOIN range(0, 2001) r(k) WHERE zz.z > 0 GROUP BY zz.exp_id, zz.z),
mw AS (
  SELECT zz.*, CASE WHEN zz.z IS NULL THEN NULL WHEN zz.z <= 0 THEN 1.0
                    ELSE greatest(0.0, 1 - 2 * i.half) END AS p_value
  FROM mw_z zz LEFT JOIN mw_i i ON zz.exp_id = i.exp_id)
SELECT e.exp_id, coalesce(wc.n_c, 0) AS n_control, coalesce(wc.n_t, 0) AS n_treatment,
       wc.effect AS ctr_effect, wc.p_value AS ctr_p_value,
       CASE WHEN mw.n1 > 0 AND mw.n2 > 0 THEN mw.u END AS mw_u, mw.p_value AS mw_p_value,
       wl.effect AS lin_effect, wl.p_value AS lin_p_value
FROM experiments e LEFT JOIN wc ON e.exp_id = wc.exp_id LEFT JOIN wl ON e.exp_id = wl.exp_id
LEFT JOIN mw ON e.exp_id = mw.exp_id
