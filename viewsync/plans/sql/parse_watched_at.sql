-- Every distinct delivered (id, text) with its UTC time, rounded half up to the second.
WITH raw AS (
  SELECT DISTINCT id, watched_at AS raw FROM (
    SELECT id, watched_at FROM movie_history
    UNION ALL SELECT id, watched_at FROM episode_history)),
parsed AS (
  SELECT id, raw,
         CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
              THEN try_strptime(substr(raw, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS base,
         substr(raw, 20, 1) = '.' AND substr(raw, 21, 1) >= '5' AS round_up
  FROM raw)
SELECT id, raw,
       CASE WHEN round_up THEN base + INTERVAL 1 SECOND ELSE base END AS watched_at,
       base IS NOT NULL AS valid
FROM parsed
