-- reads: remote_movies, remote_episodes
-- The landed remote movie table.
SELECT account_id, id, title, year, tmdb, imdb, slug, trakt, watched_at, date_added FROM remote_movies
