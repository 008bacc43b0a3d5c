-- reads: pairs
-- The one-to-one pairing: exact first, then nearest time in candidate order.
SELECT account_id, local_id, remote_id, time_diff, exact FROM new_pairs
