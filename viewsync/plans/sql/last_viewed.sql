-- Latest play time per account and item over the whole local log.
SELECT account_id, guid, max(viewed_at) AS last_viewed_at
FROM library_views
GROUP BY account_id, guid
