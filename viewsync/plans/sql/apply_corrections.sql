-- reads: repair
-- The local play log with corrected times.
SELECT * FROM corrected_views
