-- Remote play ids delivered more than once with differing content.
WITH m AS (
  SELECT id, account_id, 'movie' AS kind, received_at,
         row(id, account_id, watched_at, action, movie) AS content
  FROM movie_history),
e AS (
  SELECT id, account_id, 'episode' AS kind, received_at,
         row(id, account_id, watched_at, action, "show", episode) AS content
  FROM episode_history),
agg AS (
  SELECT id, min(account_id) AS account_id, min(kind) AS kind, count(*) AS copies,
         count(DISTINCT content) AS distinct_versions,
         min(received_at) AS first_received, max(received_at) AS last_received
  FROM m GROUP BY id
  UNION ALL
  SELECT id, min(account_id), min(kind), count(*), count(DISTINCT content),
         min(received_at), max(received_at)
  FROM e GROUP BY id)
SELECT * FROM agg WHERE distinct_versions >= 2
