-- reads: remote_movies, remote_episodes
-- Remote plays and distinct viewers per title.
WITH p AS (
  SELECT 'movie' AS kind, trakt AS title_trakt, account_id, watched_at FROM remote_movies
  UNION ALL SELECT 'episode', episode_trakt, account_id, watched_at FROM remote_episodes)
SELECT kind, title_trakt, count(*) AS plays, count(DISTINCT account_id) AS accounts,
       max(watched_at) AS last_watched
FROM p WHERE title_trakt IS NOT NULL GROUP BY kind, title_trakt
