-- reads: remote_movies, remote_episodes
-- Stored pairs whose local or remote play is gone or belongs to another account.
WITH r AS (SELECT id, account_id FROM remote_movies UNION ALL SELECT id, account_id FROM remote_episodes),
a AS (SELECT p.remote_id, p.local_id, p.account_id, v.account_id AS lacct, r.account_id AS racct
      FROM prior_pairs p LEFT JOIN library_views v ON v.id = p.local_id LEFT JOIN r ON r.id = p.remote_id),
f AS (SELECT remote_id, local_id, account_id, lacct IS NULL AS local_missing, racct IS NULL AS remote_missing,
             coalesce((lacct IS NOT NULL AND lacct <> account_id) OR (racct IS NOT NULL AND racct <> account_id),
                      false) AS account_mismatch
      FROM a)
SELECT * FROM f WHERE local_missing OR remote_missing OR account_mismatch
