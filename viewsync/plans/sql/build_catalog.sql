-- Movie and episode items of the movie and show sections, flagged when reconciled.
SELECT id AS item_id, guid, library_section_id, metadata_type, title,
       library_section_id IN (1, 2) AS in_scope
FROM library_items
WHERE (section_type = 'movie' AND metadata_type = 1)
   OR (section_type = 'show' AND metadata_type = 4)
