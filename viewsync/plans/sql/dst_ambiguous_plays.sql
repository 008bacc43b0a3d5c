-- reads: remote_movies, remote_episodes
-- Remote plays in the repeated autumn hour of New York; occurrence 1 is the daylight reading.
WITH p AS (SELECT id, account_id, watched_at FROM remote_movies WHERE watched_at IS NOT NULL
           UNION ALL SELECT id, account_id, watched_at FROM remote_episodes WHERE watched_at IS NOT NULL),
t AS (SELECT id, account_id, watched_at,
             timezone('America/New_York', timezone('UTC', watched_at)) AS here,
             timezone('America/New_York', timezone('UTC', watched_at - INTERVAL 1 HOUR)) AS earlier,
             timezone('America/New_York', timezone('UTC', watched_at + INTERVAL 1 HOUR)) AS later
      FROM p)
SELECT id AS remote_id, account_id, watched_at, here AS local_time,
       CASE WHEN here = later THEN 1 ELSE 2 END AS occurrence
FROM t WHERE here = later OR here = earlier
