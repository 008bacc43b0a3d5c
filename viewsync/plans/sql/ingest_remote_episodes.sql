-- reads: remote_movies, remote_episodes
-- The landed remote episode table.
SELECT account_id, id, show_title, show_year, season, episode, episode_title, show_trakt, show_slug,
       show_tvdb, show_imdb, show_tmdb, show_tvrage, episode_trakt, episode_tvdb, episode_imdb,
       episode_tmdb, episode_tvrage, watched_at, date_added
FROM remote_episodes
