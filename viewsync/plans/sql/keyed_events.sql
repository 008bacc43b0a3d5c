-- reads: remote_movies, remote_episodes
-- Remote movie plays and non-ignored episode plays with their catalog search keys.
SELECT account_id, id AS remote_id, 'imdb://' || imdb || '?' AS primary_key,
       'themoviedb://' || tmdb || '?' AS tmdb_key, watched_at
FROM remote_movies
UNION ALL
SELECT account_id, id,
       'thetvdb://' || show_tvdb || '/' || CAST(season AS VARCHAR) || '/' || CAST(episode AS VARCHAR) || '?',
       'themoviedb://' || show_tmdb || '/' || CAST(season AS VARCHAR) || '/' || CAST(episode AS VARCHAR) || '?',
       watched_at
FROM remote_episodes e
WHERE NOT EXISTS (SELECT 1 FROM ignored_shows i
                  WHERE i.enable = 1 AND i.account_id = e.account_id AND i.tvdb = e.show_tvdb)
