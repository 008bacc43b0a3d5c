-- reads: candidates
-- Every staged local play with each remote play of the same title and account.
SELECT * FROM candidates
