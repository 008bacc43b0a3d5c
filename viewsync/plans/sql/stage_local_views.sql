-- Stored staged rows plus in-scope local plays not staged yet, NULL titles as ''.
SELECT * FROM staged_views
UNION ALL
SELECT id, account_id, guid, metadata_type, library_section_id,
       coalesce(grandparent_title, '') AS grandparent_title, parent_index,
       coalesce(parent_title, '') AS parent_title, "index", coalesce(title, '') AS title,
       thumb_url, viewed_at, grandparent_guid, originally_available_at, device_id
FROM library_views
WHERE library_section_id IN (1, 2) AND metadata_type IN (1, 4)
  AND id NOT IN (SELECT id FROM staged_views)
