-- reads: remote_movies, remote_episodes
-- Plays per account and New York calendar day in both logs.
WITH r AS (
  SELECT account_id, CAST(timezone('America/New_York', timezone('UTC', watched_at)) AS DATE) AS day
  FROM (SELECT account_id, watched_at FROM remote_movies UNION ALL
        SELECT account_id, watched_at FROM remote_episodes)
  WHERE watched_at IS NOT NULL),
l AS (
  SELECT account_id, CAST(viewed_at AS DATE) AS day FROM library_views
  WHERE library_section_id IN (1, 2) AND metadata_type IN (1, 4) AND viewed_at IS NOT NULL),
u AS (SELECT account_id, day, 1 AS r, 0 AS l FROM r UNION ALL SELECT account_id, day, 0, 1 FROM l)
SELECT account_id, day, CAST(sum(r) AS BIGINT) AS remote_plays, CAST(sum(l) AS BIGINT) AS local_plays
FROM u GROUP BY account_id, day
