-- Corrected and pruned tables of one pass: corrections, corrected_views, pruned_views,
-- corrected_staged, pruned_settings; needs the landing, candidates and pairs fragments.
corrections AS (
  SELECT c.local_id, c.remote_time
  FROM candidates c JOIN all_pairs p ON p.local_id = c.local_id AND p.remote_id = c.remote_id
  WHERE c.time_diff IS NOT NULL AND c.time_diff <> 0),
corrected_views AS (
  SELECT v.id, v.account_id, v.guid, v.metadata_type, v.library_section_id, v.grandparent_title,
         v.parent_index, v.parent_title, v."index", v.title, v.thumb_url,
         CASE WHEN k.local_id IS NOT NULL THEN k.remote_time ELSE v.viewed_at END AS viewed_at,
         v.grandparent_guid, v.originally_available_at, v.device_id
  FROM library_views v LEFT JOIN corrections k ON k.local_id = v.id),
prunable AS (SELECT account_id FROM remote_movies UNION SELECT account_id FROM remote_episodes),
pruned_views AS (
  SELECT * FROM corrected_views
  WHERE NOT (account_id IN (SELECT account_id FROM prunable) AND library_section_id IN (1, 2)
             AND id NOT IN (SELECT local_id FROM all_pairs))),
corrected_staged AS (
  SELECT s.id, s.account_id, s.guid,
         CASE WHEN k.local_id IS NOT NULL THEN k.remote_time ELSE s.viewed_at END AS viewed_at
  FROM staged s LEFT JOIN corrections k ON k.local_id = s.id),
pruned_settings AS (
  SELECT * FROM item_settings s
  WHERE NOT (s.account_id IN (SELECT account_id FROM prunable)
             AND (NOT EXISTS (SELECT 1 FROM pruned_views v WHERE v.account_id = s.account_id)
                  OR (s.guid IS NOT NULL
                      AND NOT EXISTS (SELECT 1 FROM pruned_views v
                                      WHERE v.account_id = s.account_id AND v.guid = s.guid)
                      AND NOT EXISTS (SELECT 1 FROM pruned_views v
                                      WHERE v.account_id = s.account_id AND v.guid IS NULL)))))
