-- Per account and UTC watch month: plays (first copy per id), late ones and the longest lag.
WITH r AS (
  SELECT id, account_id, watched_at, received_at FROM movie_history
  UNION ALL SELECT id, account_id, watched_at, received_at FROM episode_history),
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn FROM r)
  WHERE rn = 1),
parsed AS (
  SELECT account_id, received_at,
         CASE WHEN regexp_full_match(watched_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
              THEN try_strptime(substr(watched_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END
         + CASE WHEN substr(watched_at, 20, 1) = '.' AND substr(watched_at, 21, 1) >= '5'
                THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END AS w
  FROM first),
lagged AS (
  SELECT account_id, w,
         CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) - CAST(epoch(w) AS BIGINT) AS lag
  FROM parsed WHERE w IS NOT NULL)
SELECT account_id, CAST(date_trunc('month', w) AS DATE) AS month, count(*) AS plays,
       count(*) FILTER (WHERE lag > 604800) AS late,
       CAST(floor(max(lag) / 86400) AS BIGINT) AS max_lag_days
FROM lagged GROUP BY account_id, month
