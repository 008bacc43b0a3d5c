-- reads: repair
-- The corrected staged copy restricted to paired plays.
SELECT id, account_id, guid, viewed_at FROM corrected_staged WHERE id IN (SELECT local_id FROM all_pairs)
