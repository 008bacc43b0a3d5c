-- reads: pairs
-- Each account's open candidates numbered in the walk's order.
WITH taken AS (SELECT local_id, remote_id FROM prior_pairs
               UNION ALL SELECT local_id, remote_id FROM new_pairs WHERE exact),
o AS (SELECT * FROM candidates
      WHERE time_diff IS NOT NULL
        AND local_id NOT IN (SELECT local_id FROM taken) AND remote_id NOT IN (SELECT remote_id FROM taken))
SELECT account_id, local_id, remote_id,
       row_number() OVER (PARTITION BY account_id ORDER BY lower(web_id) NULLS FIRST, season NULLS FIRST,
                          episode NULLS FIRST, abs(time_diff), local_id, remote_id) AS rank
FROM o
