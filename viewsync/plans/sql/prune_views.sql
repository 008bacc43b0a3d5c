-- reads: repair
-- The corrected log minus unpaired plays of prunable accounts in the reconciled sections.
SELECT id, account_id, guid, metadata_type, library_section_id, title, viewed_at FROM pruned_views
