-- reads: remote_movies, remote_episodes
-- In-scope local plays that link to no remote play, with the reason.
WITH aliases AS (SELECT account_id, id AS remote_id, watched_at, 'imdb:' AS agent, lower(imdb) AS k, imdb AS web_id, NULL::INTEGER AS season, NULL::INTEGER AS episode FROM remote_movies WHERE imdb IS NOT NULL UNION ALL SELECT account_id, id, watched_at, 'themoviedb:', lower(tmdb), tmdb, NULL, NULL FROM remote_movies WHERE tmdb IS NOT NULL UNION ALL SELECT account_id, id, watched_at, 'thetvdb:', lower(show_tvdb || '/' || CAST(season AS VARCHAR) || '/' || CAST(episode AS VARCHAR)), show_tvdb, season, episode FROM remote_episodes WHERE show_tvdb IS NOT NULL AND season IS NOT NULL AND episode IS NOT NULL UNION ALL SELECT account_id, id, watched_at, 'themoviedb:', lower(show_tmdb || '/' || CAST(season AS VARCHAR) || '/' || CAST(episode AS VARCHAR)), show_tmdb, season, episode FROM remote_episodes WHERE show_tmdb IS NOT NULL AND season IS NOT NULL AND episode IS NOT NULL),
l AS (
  SELECT id, account_id, guid,
         CASE WHEN strpos(guid, '//') > 0 THEN lower(substr(split_part(guid, '//', 1), 20)) END AS agent,
         lower(CASE WHEN strpos(guid, '//') > 0
                    THEN split_part(substr(guid, strpos(guid, '//') + 2), '?', 1) END) AS k
  FROM library_views WHERE library_section_id IN (1, 2) AND metadata_type IN (1, 4))
SELECT id AS local_id, account_id, guid,
       CASE WHEN guid IS NULL THEN 'no_guid'
            WHEN agent IS NULL OR agent NOT IN ('imdb:', 'themoviedb:', 'thetvdb:') THEN 'unknown_agent'
            ELSE 'no_remote_play' END AS reason
FROM l
WHERE NOT EXISTS (SELECT 1 FROM aliases a WHERE a.account_id = l.account_id AND a.agent = l.agent AND a.k = l.k)
