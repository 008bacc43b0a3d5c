-- Play count per account and item over the whole local log.
SELECT account_id, guid, count(*) AS plays
FROM library_views
GROUP BY account_id, guid
