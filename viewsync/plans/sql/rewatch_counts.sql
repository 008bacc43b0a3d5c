-- reads: remote_movies, remote_episodes
-- Titles an account watched more than once.
WITH p AS (
  SELECT 'movie' AS kind, trakt AS title_trakt, account_id, watched_at FROM remote_movies
  UNION ALL SELECT 'episode', episode_trakt, account_id, watched_at FROM remote_episodes)
SELECT account_id, kind, title_trakt, count(*) AS plays, min(watched_at) AS first_watched,
       max(watched_at) AS last_watched
FROM p WHERE title_trakt IS NOT NULL GROUP BY account_id, kind, title_trakt HAVING count(*) >= 2
