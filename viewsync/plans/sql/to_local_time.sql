-- reads: remote_movies, remote_episodes
-- Every remote play's UTC time as New York wall clock, with the offset in seconds.
WITH p AS (SELECT id, watched_at FROM remote_movies UNION ALL SELECT id, watched_at FROM remote_episodes),
t AS (SELECT id, watched_at, timezone('America/New_York', timezone('UTC', watched_at)) AS local_time
      FROM p WHERE watched_at IS NOT NULL)
SELECT id AS remote_id, watched_at, local_time,
       CAST(date_diff('second', watched_at, local_time) AS INTEGER) AS offset_seconds
FROM t
