-- reads: repair
-- Every kept rollup's last play time from the pruned log.
SELECT s.id, s.account_id, s.guid,
       (SELECT max(v.viewed_at) FROM pruned_views v
        WHERE v.account_id = s.account_id AND v.guid = s.guid) AS last_viewed_at
FROM pruned_settings s
