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
l AS (
  SELECT t.campaign_id, t.post_id, t.author_id,
         (SELECT count(*) FROM f, fm WHERE fm.campaign_id = t.campaign_id AND f.post_id = t.post_id
            AND f.action = 'like' AND f.day BETWEEN fm.start_date AND fm.end_date) AS likes
  FROM tagged t)
SELECT campaign_id, CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY likes DESC, post_id) AS INTEGER) AS place,
       post_id, author_id, likes
FROM l QUALIFY place <= 3
