-- reads: remote_movies, remote_episodes
-- Primary and TMDB catalog search keys of every remote play.
SELECT account_id, id AS remote_id, 'movie' AS kind,
       'imdb://' || imdb || '?' AS primary_key, 'themoviedb://' || tmdb || '?' AS tmdb_key
FROM remote_movies
UNION ALL
SELECT account_id, id, 'episode',
       'thetvdb://' || show_tvdb || '/' || CAST(season AS VARCHAR) || '/' || CAST(episode AS VARCHAR) || '?',
       'themoviedb://' || show_tmdb || '/' || CAST(season AS VARCHAR) || '/' || CAST(episode AS VARCHAR) || '?'
FROM remote_episodes
