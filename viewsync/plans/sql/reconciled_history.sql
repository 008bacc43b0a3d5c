-- reads: pairs
-- Every remote play with its paired local play, if any.
WITH r AS (SELECT account_id, id, 'movie' AS kind, title, watched_at FROM remote_movies
           UNION ALL SELECT account_id, id, 'episode', episode_title, watched_at FROM remote_episodes)
SELECT r.account_id, r.id AS remote_id, r.kind, r.title, r.watched_at,
       timezone('America/New_York', timezone('UTC', r.watched_at)) AS remote_local_time,
       p.local_id, v.viewed_at AS local_viewed_at
FROM r LEFT JOIN all_pairs p ON p.remote_id = r.id LEFT JOIN library_views v ON v.id = p.local_id
