-- reads: remote_movies, remote_episodes
-- Viewing sessions per account, split where more than four hours pass between plays.
WITH p AS (
  SELECT account_id, watched_at, 'movie' AS kind FROM remote_movies WHERE watched_at IS NOT NULL
  UNION ALL
  SELECT account_id, watched_at, 'episode' FROM remote_episodes WHERE watched_at IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(watched_at) OVER w IS NULL
                       OR date_diff('second', lag(watched_at) OVER w, watched_at) > 14400
                     THEN 1 ELSE 0 END AS starts
      FROM p WINDOW w AS (PARTITION BY account_id ORDER BY watched_at)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY account_id ORDER BY watched_at
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g)
SELECT account_id, min(watched_at) AS session_start, max(watched_at) AS session_end,
       count(*) AS plays, count(*) FILTER (WHERE kind = 'episode') AS episode_plays
FROM s GROUP BY account_id, sid
