-- reads: remote_movies, remote_episodes
-- Titles watched remotely that no catalog item's guid links to, per account.
WITH plays AS (
  SELECT account_id, id, 'movie' AS kind, trakt AS title_id, title, NULL::VARCHAR AS show_title,
         NULL::INT AS season, NULL::INT AS episode, watched_at,
         ['imdb://' || imdb, 'themoviedb://' || tmdb] AS links
  FROM remote_movies
  UNION ALL
  SELECT account_id, id, 'episode', episode_trakt, episode_title, show_title, season, episode, watched_at,
         ['thetvdb://' || show_tvdb || '/' || season || '/' || episode,
          'themoviedb://' || show_tmdb || '/' || season || '/' || episode]
  FROM remote_episodes),
items AS (
  SELECT *, lower(split_part(substr(guid, 20), '?', 1)) AS link
  FROM library_items
  WHERE (section_type = 'movie' AND metadata_type = 1) OR (section_type = 'show' AND metadata_type = 4)),
held AS (
  SELECT DISTINCT p.account_id, p.kind, p.title_id
  FROM (SELECT account_id, kind, title_id, lower(unnest(links)) AS link FROM plays) p
  JOIN items i ON i.link = p.link),
latest AS (
  SELECT *, count(*) OVER t AS plays, max(watched_at) OVER t AS last_watched,
         row_number() OVER (PARTITION BY account_id, kind, title_id
                            ORDER BY watched_at DESC NULLS LAST, id DESC) AS rn
  FROM plays WHERE title_id IS NOT NULL WINDOW t AS (PARTITION BY account_id, kind, title_id))
SELECT account_id, kind, title_id, title, show_title, season, episode, plays, last_watched,
       EXISTS (SELECT 1 FROM items i
               WHERE coalesce(split_part(i.link, '://', 1) NOT IN ('imdb', 'themoviedb', 'thetvdb'), true)
                 AND CASE WHEN l.kind = 'movie' THEN i.metadata_type = 1 AND i.title = l.title
                          ELSE i.metadata_type = 4 AND i.grandparent_title = l.show_title
                               AND i.parent_index = l.season AND i."index" = l.episode END) AS same_name
FROM latest l ANTI JOIN held h USING (account_id, kind, title_id)
WHERE rn = 1
