WITH p AS (SELECT DISTINCT post_id, author_id, created_at, text FROM posts),
fm AS (SELECT campaign_id, hashtag, start_date, end_date FROM campaigns WHERE kind = 'flashmob' AND hashtag IS NOT NULL),
tagged AS (
  SELECT fm.campaign_id, p.post_id, p.author_id, CAST(timezone('UTC', p.created_at) AS DATE) AS created_day
  FROM p JOIN fm ON CAST(timezone('UTC', p.created_at) AS DATE) BETWEEN fm.start_date AND fm.end_date
  WHERE p.text IS NOT NULL
    AND regexp_matches(p.text, '(?i)(^|[^\pL\p{Nd}_])' || replace(fm.hashtag, '#', '\#') || '($|[^\pL\p{Nd}_])')),
f AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  WHERE time IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) <> DATE '1970-01-01'),
spine AS (
  SELECT fm.campaign_id, CAST(g.d AS DATE) AS day FROM fm, generate_series(fm.start_date, fm.end_date, INTERVAL 1 DAY) g(d)),
created AS (
  SELECT campaign_id, created_day AS day, count(DISTINCT post_id) AS tagged_posts, count(DISTINCT author_id) AS authors
  FROM tagged GROUP BY ALL),
reach AS (
  SELECT t.campaign_id, f.day, count(*) FILTER (WHERE f.action = 'view') AS views,
         count(*) FILTER (WHERE f.action = 'like') AS likes
  FROM f JOIN (SELECT DISTINCT campaign_id, post_id FROM tagged) t ON f.post_id = t.post_id
  JOIN fm ON fm.campaign_id = t.campaign_id AND f.day BETWEEN fm.start_date AND fm.end_date
  GROUP BY ALL)
SELECT s.campaign_id, s.day, coalesce(c.tagged_posts, 0) AS tagged_posts, coalesce(c.authors, 0) AS authors,
       CAST(coalesce(r.views, 0) AS BIGINT) AS views, CAST(coalesce(r.likes, 0) AS BIGINT) AS likes
FROM spine s LEFT JOIN created c ON s.campaign_id = c.campaign_id AND s.day = c.day
LEFT JOIN reach r ON s.campaign_id = r.campaign_id AND s.day = r.day
