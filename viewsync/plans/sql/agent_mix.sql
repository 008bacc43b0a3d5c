-- In-scope local plays per account and guid agent.
WITH a AS (
  SELECT account_id,
         coalesce(CASE WHEN strpos(guid, '//') > 0
                       THEN lower(substr(split_part(guid, '//', 1), 20)) END, 'none') AS agent
  FROM library_views
  WHERE library_section_id IN (1, 2) AND metadata_type IN (1, 4))
SELECT account_id, agent, count(*) AS plays,
       agent IN ('imdb:', 'themoviedb:', 'thetvdb:') AS linkable
FROM a GROUP BY account_id, agent
