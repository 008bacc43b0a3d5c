-- reads: pairs
-- Missing remote plays that no catalog item matches.
WITH keyed AS (SELECT account_id, id AS remote_id, 'imdb://' || imdb || '?' AS primary_key, 'themoviedb://' || tmdb || '?' AS tmdb_key, watched_at FROM remote_movies UNION ALL SELECT account_id, id, 'thetvdb://' || show_tvdb || '/' || CAST(season AS VARCHAR) || '/' || CAST(episode AS VARCHAR) || '?', 'themoviedb://' || show_tmdb || '/' || CAST(season AS VARCHAR) || '/' || CAST(episode AS VARCHAR) || '?', watched_at FROM remote_episodes e WHERE NOT EXISTS (SELECT 1 FROM ignored_shows i WHERE i.enable = 1 AND i.account_id = e.account_id AND i.tvdb = e.show_tvdb)),
missing AS (SELECT * FROM keyed WHERE remote_id NOT IN (SELECT remote_id FROM all_pairs) AND remote_id NOT IN (SELECT remote_id FROM candidates WHERE remote_id IS NOT NULL AND local_id NOT IN (SELECT local_id FROM all_pairs))),
items AS (SELECT id AS item_id, guid FROM library_items WHERE ((section_type = 'movie' AND metadata_type = 1) OR (section_type = 'show' AND metadata_type = 4)) AND library_section_id IN (1, 2)),
matched AS (SELECT DISTINCT m.account_id, m.remote_id, i.item_id, i.guid, m.watched_at FROM missing m JOIN items i ON (m.primary_key IS NOT NULL AND contains(i.guid, m.primary_key)) OR (m.tmdb_key IS NOT NULL AND contains(i.guid, m.tmdb_key)))
SELECT account_id, remote_id, primary_key, tmdb_key, watched_at FROM missing
WHERE remote_id NOT IN (SELECT remote_id FROM matched)
