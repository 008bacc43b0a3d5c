-- Staged plays whose local row vanished or changed guid or time.
SELECT s.id, s.account_id,
       CASE WHEN l.id IS NULL THEN 'gone' ELSE 'changed' END AS state,
       s.viewed_at AS staged_viewed_at, l.viewed_at AS local_viewed_at
FROM staged_views s
LEFT JOIN library_views l ON l.id = s.id
WHERE l.id IS NULL
   OR s.guid IS DISTINCT FROM l.guid
   OR s.viewed_at IS DISTINCT FROM l.viewed_at
