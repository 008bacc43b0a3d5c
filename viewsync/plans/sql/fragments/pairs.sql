-- The pairing walk as rounds: each round accepts every open candidate that ranks first for both its
-- local and its remote id and drops the candidates touching an accepted id. Defines new_pairs and
-- all_pairs (stored pairs plus new ones); needs the landing and candidates fragments.
RECURSIVE open_cands AS (
  SELECT account_id, local_id, remote_id, time_diff, time_diff <> 0 AS drifted, lower(web_id) AS web,
         season, episode, abs(time_diff) AS distance
  FROM candidates
  WHERE time_diff IS NOT NULL
    AND local_id NOT IN (SELECT local_id FROM prior_pairs)
    AND remote_id NOT IN (SELECT remote_id FROM prior_pairs)),
walk AS (
  SELECT account_id, local_id, remote_id, time_diff, drifted, web, season, episode, distance,
         'open' AS status
  FROM open_cands
  UNION ALL
  SELECT account_id, local_id, remote_id, time_diff, drifted, web, season, episode, distance,
         CASE WHEN mutual THEN 'accepted' ELSE 'open' END
  FROM (
    SELECT *, bool_or(mutual) OVER (PARTITION BY local_id) AS local_taken,
              bool_or(mutual) OVER (PARTITION BY remote_id) AS remote_taken
    FROM (
      SELECT *,
             row_number() OVER (PARTITION BY local_id ORDER BY drifted, web NULLS FIRST,
                                season NULLS FIRST, episode NULLS FIRST, distance, local_id, remote_id) = 1
             AND row_number() OVER (PARTITION BY remote_id ORDER BY drifted, web NULLS FIRST,
                                season NULLS FIRST, episode NULLS FIRST, distance, local_id, remote_id) = 1
             AS mutual
      FROM walk WHERE status = 'open') ranked) marked
  WHERE mutual OR NOT (local_taken OR remote_taken)),
new_pairs AS (
  SELECT account_id, local_id, remote_id, time_diff, time_diff = 0 AS exact
  FROM walk WHERE status = 'accepted'),
all_pairs AS (
  SELECT account_id, local_id, remote_id FROM prior_pairs
  UNION ALL SELECT account_id, local_id, remote_id FROM new_pairs)
