-- reads: candidates
-- Staged plays without a time, with how many remote plays they link to.
SELECT s.id AS local_id, s.account_id, s.guid,
       (SELECT count(DISTINCT c.remote_id) FROM candidates c WHERE c.local_id = s.id) AS linked_remote
FROM staged s WHERE s.viewed_at IS NULL
