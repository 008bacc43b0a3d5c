-- reads: repair
-- Rollups kept after pruning.
SELECT id, account_id, guid, view_count, last_viewed_at FROM pruned_settings
