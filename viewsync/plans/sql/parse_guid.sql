-- Agent, key and query flag of every local play's guid.
SELECT id, account_id,
       CASE WHEN strpos(guid, '//') > 0
            THEN lower(substr(split_part(guid, '//', 1), 20)) END AS agent,
       CASE WHEN strpos(guid, '//') > 0
            THEN split_part(substr(guid, strpos(guid, '//') + 2), '?', 1) END AS key,
       strpos(guid, '?') > 0 AS has_query
FROM library_views
