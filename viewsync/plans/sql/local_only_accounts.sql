-- reads: remote_movies, remote_episodes
-- Accounts with local plays but no remote history.
SELECT account_id, count(*) AS local_plays,
       count(*) FILTER (WHERE library_section_id IN (1, 2) AND metadata_type IN (1, 4)) AS in_scope_local,
       max(viewed_at) AS last_viewed_at
FROM library_views
WHERE account_id NOT IN (SELECT account_id FROM remote_movies UNION SELECT account_id FROM remote_episodes)
GROUP BY account_id
