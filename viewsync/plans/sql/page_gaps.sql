-- Page numbers missing below the highest landed page per account and kind.
WITH tops AS (
  SELECT account_id, kind, max(page) AS top FROM history_pages GROUP BY account_id, kind),
expected AS (
  SELECT account_id, kind, CAST(unnest(range(1, top + 1)) AS INTEGER) AS page FROM tops)
SELECT e.account_id, e.kind, e.page
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM history_pages h
                  WHERE h.account_id = e.account_id AND h.kind = e.kind AND h.page = e.page)
