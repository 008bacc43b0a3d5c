-- reads: remote_movies, remote_episodes
-- Per account: remote and local log sizes and whether pruning may touch it.
WITH r AS (SELECT account_id, count(*) AS n FROM (
             SELECT account_id FROM remote_movies UNION ALL SELECT account_id FROM remote_episodes)
           GROUP BY account_id),
l AS (SELECT account_id, count(*) AS n,
             count(*) FILTER (WHERE library_section_id IN (1, 2) AND metadata_type IN (1, 4)) AS s
      FROM library_views GROUP BY account_id),
a AS (SELECT account_id FROM r UNION SELECT account_id FROM l)
SELECT a.account_id, coalesce(r.n, 0) AS remote_plays, coalesce(l.n, 0) AS local_plays,
       coalesce(l.s, 0) AS in_scope_local, coalesce(r.n, 0) >= 1 AS prunable
FROM a LEFT JOIN r USING (account_id) LEFT JOIN l USING (account_id)
