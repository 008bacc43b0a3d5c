-- reads: pairs
-- Per account and New York month: remote plays, paired plays and their share.
WITH r AS (SELECT account_id, id, watched_at FROM remote_movies WHERE watched_at IS NOT NULL
           UNION ALL SELECT account_id, id, watched_at FROM remote_episodes WHERE watched_at IS NOT NULL),
g AS (SELECT account_id,
             CAST(date_trunc('month', timezone('America/New_York', timezone('UTC', watched_at))) AS DATE) AS month,
             count(*) AS remote_plays,
             count(*) FILTER (WHERE id IN (SELECT remote_id FROM all_pairs)) AS paired
      FROM r GROUP BY ALL)
SELECT account_id, month, remote_plays, paired, CAST(paired AS DOUBLE) / remote_plays AS paired_share FROM g
