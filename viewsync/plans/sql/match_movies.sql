-- reads: remote_movies, remote_episodes
-- In-scope local plays linked to remote movie plays by IMDB or TMDB id (ASCII case ignored).
WITH l AS (
  SELECT id AS local_id, account_id,
         CASE WHEN strpos(guid, '//') > 0 THEN lower(substr(split_part(guid, '//', 1), 20)) END AS agent,
         lower(CASE WHEN strpos(guid, '//') > 0
                    THEN split_part(substr(guid, strpos(guid, '//') + 2), '?', 1) END) AS k
  FROM library_views WHERE library_section_id IN (1, 2) AND metadata_type IN (1, 4))
SELECT l.account_id, l.local_id, m.id AS remote_id, 'imdb' AS id_system, m.imdb AS web_id
FROM l JOIN remote_movies m ON m.account_id = l.account_id AND l.agent = 'imdb:' AND lower(m.imdb) = l.k
UNION ALL
SELECT l.account_id, l.local_id, m.id, 'tmdb', m.tmdb
FROM l JOIN remote_movies m ON m.account_id = l.account_id AND l.agent = 'themoviedb:' AND lower(m.tmdb) = l.k
