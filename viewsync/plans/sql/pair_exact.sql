-- reads: pairs
-- Exact-time pairs; the full walk visits every exact candidate first in the exact pass's order.
SELECT account_id, local_id, remote_id FROM new_pairs WHERE exact
