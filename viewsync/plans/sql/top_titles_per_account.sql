-- reads: remote_movies, remote_episodes
-- Each account's ten most-played titles, ties broken by kind and title id.
WITH p AS (
  SELECT 'movie' AS kind, trakt AS title_trakt, account_id FROM remote_movies
  UNION ALL SELECT 'episode', episode_trakt, account_id FROM remote_episodes),
c AS (SELECT account_id, kind, title_trakt, count(*) AS plays FROM p
      WHERE title_trakt IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY plays DESC, kind, title_trakt) AS rank
      FROM c)
SELECT account_id, CAST(rank AS INTEGER) AS rank, kind, title_trakt, plays FROM r WHERE rank <= 10
