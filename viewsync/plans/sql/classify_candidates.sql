-- reads: candidates
-- Per account and class: candidate rows, distinct local plays and distinct remote plays.
SELECT account_id,
       CASE WHEN time_diff IS NULL THEN 'unpairable' WHEN time_diff = 0 THEN 'exact' ELSE 'drifted' END AS class,
       count(*) AS candidates, count(DISTINCT local_id) AS local_plays, count(DISTINCT remote_id) AS remote_plays
FROM candidates GROUP BY ALL
