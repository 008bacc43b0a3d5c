-- Rollups whose stored count or last time disagrees with the local log.
WITH actual AS (
  SELECT account_id, guid, count(*) AS n, max(viewed_at) AS last
  FROM library_views WHERE guid IS NOT NULL GROUP BY account_id, guid)
SELECT s.id, s.account_id, s.guid, s.view_count AS stored_count,
       coalesce(a.n, 0) AS actual_count, s.last_viewed_at AS stored_last, a.last AS actual_last
FROM item_settings s
LEFT JOIN actual a ON a.account_id = s.account_id AND a.guid = s.guid
WHERE s.view_count IS DISTINCT FROM coalesce(a.n, 0)
   OR s.last_viewed_at IS DISTINCT FROM a.last
