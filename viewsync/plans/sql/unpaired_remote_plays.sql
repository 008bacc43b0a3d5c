-- reads: pairs
-- Per account: remote plays, paired, unpaired, and unpaired without any candidate.
WITH r AS (SELECT account_id, id FROM remote_movies UNION ALL SELECT account_id, id FROM remote_episodes),
x AS (SELECT account_id, id IN (SELECT remote_id FROM all_pairs) AS paired,
             id IN (SELECT remote_id FROM candidates WHERE remote_id IS NOT NULL) AS linked FROM r)
SELECT account_id, count(*) AS remote_plays, count(*) FILTER (WHERE paired) AS paired,
       count(*) FILTER (WHERE NOT paired) AS unpaired,
       count(*) FILTER (WHERE NOT paired AND NOT linked) AS no_candidate
FROM x GROUP BY account_id
