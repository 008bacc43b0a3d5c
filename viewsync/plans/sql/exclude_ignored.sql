-- reads: remote_movies, remote_episodes
-- Remote episode plays minus shows the account switched off.
SELECT e.account_id, e.id AS remote_id, e.show_tvdb, e.season, e.episode, e.watched_at
FROM remote_episodes e
WHERE NOT EXISTS (SELECT 1 FROM ignored_shows i
                  WHERE i.enable = 1 AND i.account_id = e.account_id AND i.tvdb = e.show_tvdb)
