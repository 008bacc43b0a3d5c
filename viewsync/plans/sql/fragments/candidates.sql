-- Candidates: every staged local play with each linked remote play (NULL remote columns
-- when none), as a CTE named candidates; needs the landing fragment.
staged AS (SELECT * FROM staged_views UNION ALL SELECT id, account_id, guid, metadata_type, library_section_id, coalesce(grandparent_title, '') AS grandparent_title, parent_index, coalesce(parent_title, '') AS parent_title, "index", coalesce(title, '') AS title, thumb_url, viewed_at, grandparent_guid, originally_available_at, device_id FROM library_views WHERE library_section_id IN (1, 2) AND metadata_type IN (1, 4) AND id NOT IN (SELECT id FROM staged_views)),
aliases AS (SELECT account_id, id AS remote_id, watched_at, 'imdb:' AS agent, lower(imdb) AS k, imdb AS web_id, NULL::INTEGER AS season, NULL::INTEGER AS episode FROM remote_movies WHERE imdb IS NOT NULL UNION ALL SELECT account_id, id, watched_at, 'themoviedb:', lower(tmdb), tmdb, NULL, NULL FROM remote_movies WHERE tmdb IS NOT NULL UNION ALL SELECT account_id, id, watched_at, 'thetvdb:', lower(show_tvdb || '/' || CAST(season AS VARCHAR) || '/' || CAST(episode AS VARCHAR)), show_tvdb, season, episode FROM remote_episodes WHERE show_tvdb IS NOT NULL AND season IS NOT NULL AND episode IS NOT NULL UNION ALL SELECT account_id, id, watched_at, 'themoviedb:', lower(show_tmdb || '/' || CAST(season AS VARCHAR) || '/' || CAST(episode AS VARCHAR)), show_tmdb, season, episode FROM remote_episodes WHERE show_tmdb IS NOT NULL AND season IS NOT NULL AND episode IS NOT NULL),
l AS (
  SELECT *, CASE WHEN strpos(guid, '//') > 0 THEN lower(substr(split_part(guid, '//', 1), 20)) END AS agent,
         lower(CASE WHEN strpos(guid, '//') > 0
                    THEN split_part(substr(guid, strpos(guid, '//') + 2), '?', 1) END) AS k
  FROM staged),
j AS (
  SELECT l.account_id, l.id AS local_id, a.remote_id, l.guid, a.web_id, l.grandparent_title, l.title,
         a.season, a.episode, l.viewed_at AS local_time,
         timezone('America/New_York', timezone('UTC', a.watched_at)) AS remote_time
  FROM l LEFT JOIN aliases a ON a.account_id = l.account_id AND a.agent = l.agent AND a.k = l.k),
candidates AS (SELECT *, date_diff('second', local_time, remote_time) AS time_diff FROM j)
