-- One row per play element of every valid landed page.
WITH e AS (
  SELECT p.page_id, p.account_id, p.kind, p.fetched_at, x.pos - 1 AS position, x.elem
  FROM history_pages p,
       LATERAL (SELECT unnest(CAST(json_extract(p.body, '$[*]') AS JSON[])) AS elem,
                       generate_subscripts(CAST(json_extract(p.body, '$[*]') AS JSON[]), 1) AS pos) x
  WHERE json_valid(p.body) AND json_type(p.body) = 'ARRAY')
SELECT page_id, CAST(position AS INTEGER) AS position, account_id, kind, fetched_at,
       CAST(elem->>'$.id' AS BIGINT) AS id, elem->>'$.watched_at' AS watched_at,
       CASE WHEN kind = 'movies' THEN elem->>'$.movie.title' ELSE elem->>'$.episode.title' END AS title,
       CASE WHEN kind <> 'movies' THEN elem->>'$.show.title' END AS show_title,
       TRY_CAST(CASE WHEN kind = 'movies' THEN elem->>'$.movie.year' ELSE elem->>'$.show.year' END AS INTEGER) AS year,
       TRY_CAST(CASE WHEN kind <> 'movies' THEN elem->>'$.episode.season' END AS INTEGER) AS season,
       TRY_CAST(CASE WHEN kind <> 'movies' THEN elem->>'$.episode.number' END AS INTEGER) AS number,
       CASE WHEN kind = 'movies' THEN elem->>'$.movie.ids.imdb' ELSE elem->>'$.show.ids.imdb' END AS imdb,
       TRY_CAST(CASE WHEN kind = 'movies' THEN elem->>'$.movie.ids.tmdb' ELSE elem->>'$.show.ids.tmdb' END AS BIGINT) AS tmdb,
       TRY_CAST(CASE WHEN kind <> 'movies' THEN elem->>'$.show.ids.tvdb' END AS BIGINT) AS tvdb
FROM e
WHERE json_type(elem) = 'OBJECT' AND json_type(elem, '$.id') IN ('BIGINT', 'UBIGINT')
