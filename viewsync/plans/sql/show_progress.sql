-- reads: remote_movies, remote_episodes
-- Per account and show: plays, distinct regular episodes, first and last watch, latest title.
SELECT account_id, show_trakt,
       arg_max(show_title, (watched_at IS NOT NULL, watched_at, id)) AS show_title,
       count(*) AS plays,
       count(DISTINCT CASE WHEN season >= 1 AND episode IS NOT NULL THEN (season, episode) END) AS episodes,
       min(watched_at) AS first_watched, max(watched_at) AS last_watched
FROM remote_episodes WHERE show_trakt IS NOT NULL GROUP BY account_id, show_trakt
