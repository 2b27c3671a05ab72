SELECT DISTINCT post_id, author_id, created_at, text FROM posts
