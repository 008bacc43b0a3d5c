-- reads: pairs
-- Candidates still pairable after the exact pass.
WITH taken AS (SELECT local_id, remote_id FROM prior_pairs
               UNION ALL SELECT local_id, remote_id FROM new_pairs WHERE exact)
SELECT account_id, local_id, remote_id, web_id, season, episode, local_time, remote_time, time_diff
FROM candidates
WHERE time_diff IS NOT NULL
  AND local_id NOT IN (SELECT local_id FROM taken) AND remote_id NOT IN (SELECT remote_id FROM taken)
