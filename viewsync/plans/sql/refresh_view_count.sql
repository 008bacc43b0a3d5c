-- reads: repair
-- Kept rollups with counts set from the pruned log where some row of the key disagrees.
WITH n AS (SELECT account_id, guid, count(*) AS n FROM pruned_views WHERE guid IS NOT NULL GROUP BY ALL),
stale AS (SELECT DISTINCT s.account_id, s.guid, n.n FROM pruned_settings s
          JOIN n ON n.account_id = s.account_id AND n.guid = s.guid
          WHERE s.view_count IS NOT NULL AND s.view_count <> n.n)
SELECT s.id, s.account_id, s.guid, coalesce(CAST(st.n AS INTEGER), s.view_count) AS view_count
FROM pruned_settings s LEFT JOIN stale st ON st.account_id = s.account_id AND st.guid = s.guid
