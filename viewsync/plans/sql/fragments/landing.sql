-- Landed remote tables (first arrival per play id over history rows and page plays),
-- as CTEs named remote_movies and remote_episodes.
page_elems AS (
  SELECT p.page_id, p.account_id, p.kind, p.fetched_at, e.pos - 1 AS position, e.elem
  FROM history_pages p,
       LATERAL (SELECT unnest(CAST(json_extract(p.body, '$[*]') AS JSON[])) AS elem,
                       generate_subscripts(CAST(json_extract(p.body, '$[*]') AS JSON[]), 1) AS pos) e
  WHERE json_valid(p.body) AND json_type(p.body) = 'ARRAY'),
page_plays AS (
  SELECT * FROM page_elems
  WHERE json_type(elem) = 'OBJECT' AND json_type(elem, '$.id') IN ('BIGINT', 'UBIGINT')),
movie_rows AS (
  SELECT account_id, id, movie.title AS title, movie.year AS year,
         nullif(CAST(movie.ids.tmdb AS VARCHAR), 'None') AS tmdb, nullif(movie.ids.imdb, 'None') AS imdb,
         nullif(movie.ids.slug, 'None') AS slug, nullif(CAST(movie.ids.trakt AS VARCHAR), 'None') AS trakt,
         watched_at AS raw, received_at AS arrival, 0 AS src, NULL::BIGINT AS page_id, NULL::INT AS position
  FROM movie_history
  UNION ALL
  SELECT account_id, CAST(elem->>'$.id' AS BIGINT), elem->>'$.movie.title', TRY_CAST(elem->>'$.movie.year' AS INT),
         nullif(elem->>'$.movie.ids.tmdb', 'None'), nullif(elem->>'$.movie.ids.imdb', 'None'),
         nullif(elem->>'$.movie.ids.slug', 'None'), nullif(elem->>'$.movie.ids.trakt', 'None'),
         elem->>'$.watched_at', fetched_at, 1, page_id, position
  FROM page_plays WHERE kind = 'movies'),
movies_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival, src, page_id, position) AS rn
    FROM movie_rows) WHERE rn = 1),
remote_movies AS (
SELECT account_id, id, title, year, tmdb, imdb, slug, trakt,
       CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
            THEN try_strptime(substr(raw, 1, 19), '%Y-%m-%dT%H:%M:%S') END
       + CASE WHEN substr(raw, 20, 1) = '.' AND substr(raw, 21, 1) >= '5'
              THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END AS watched_at,
       TIMESTAMP '2025-02-01 00:00:00' AS date_added
FROM movies_first),
episode_rows AS (
  SELECT account_id, id, "show".title AS show_title, "show".year AS show_year,
         episode.season AS season, episode.number AS episode, episode.title AS episode_title,
         nullif(CAST("show".ids.trakt AS VARCHAR), 'None') AS show_trakt,
         nullif("show".ids.slug, 'None') AS show_slug,
         nullif(CAST("show".ids.tvdb AS VARCHAR), 'None') AS show_tvdb,
         nullif("show".ids.imdb, 'None') AS show_imdb,
         nullif(CAST("show".ids.tmdb AS VARCHAR), 'None') AS show_tmdb,
         nullif(CAST("show".ids.tvrage AS VARCHAR), 'None') AS show_tvrage,
         nullif(CAST(episode.ids.trakt AS VARCHAR), 'None') AS episode_trakt,
         nullif(CAST(episode.ids.tvdb AS VARCHAR), 'None') AS episode_tvdb,
         nullif(episode.ids.imdb, 'None') AS episode_imdb,
         nullif(CAST(episode.ids.tmdb AS VARCHAR), 'None') AS episode_tmdb,
         nullif(CAST(episode.ids.tvrage AS VARCHAR), 'None') AS episode_tvrage,
         watched_at AS raw, received_at AS arrival, 0 AS src, NULL::BIGINT AS page_id, NULL::INT AS position
  FROM episode_history
  UNION ALL
  SELECT account_id, CAST(elem->>'$.id' AS BIGINT), elem->>'$.show.title',
         TRY_CAST(elem->>'$.show.year' AS INT), TRY_CAST(elem->>'$.episode.season' AS INT),
         TRY_CAST(elem->>'$.episode.number' AS INT), elem->>'$.episode.title',
         nullif(elem->>'$.show.ids.trakt', 'None'), nullif(elem->>'$.show.ids.slug', 'None'),
         nullif(elem->>'$.show.ids.tvdb', 'None'), nullif(elem->>'$.show.ids.imdb', 'None'),
         nullif(elem->>'$.show.ids.tmdb', 'None'), nullif(elem->>'$.show.ids.tvrage', 'None'),
         nullif(elem->>'$.episode.ids.trakt', 'None'), nullif(elem->>'$.episode.ids.tvdb', 'None'),
         nullif(elem->>'$.episode.ids.imdb', 'None'), nullif(elem->>'$.episode.ids.tmdb', 'None'),
         nullif(elem->>'$.episode.ids.tvrage', 'None'),
         elem->>'$.watched_at', fetched_at, 1, page_id, position
  FROM page_plays WHERE kind = 'episodes'),
episodes_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival, src, page_id, position) AS rn
    FROM episode_rows) WHERE rn = 1),
remote_episodes AS (
SELECT account_id, id, show_title, show_year, season, episode, episode_title, show_trakt, show_slug,
       show_tvdb, show_imdb, show_tmdb, show_tvrage, episode_trakt, episode_tvdb, episode_imdb,
       episode_tmdb, episode_tvrage,
       CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
            THEN try_strptime(substr(raw, 1, 19), '%Y-%m-%dT%H:%M:%S') END
       + CASE WHEN substr(raw, 20, 1) = '.' AND substr(raw, 21, 1) >= '5'
              THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END AS watched_at,
       TIMESTAMP '2025-02-01 00:00:00' AS date_added
FROM episodes_first)
