-- reads: remote_movies, remote_episodes
-- TMDB ids used by a remote movie and by a remote show.
WITH m AS (SELECT tmdb, account_id FROM remote_movies WHERE tmdb IS NOT NULL),
e AS (SELECT show_tmdb AS tmdb, account_id FROM remote_episodes WHERE show_tmdb IS NOT NULL)
SELECT tmdb, (SELECT count(*) FROM m WHERE m.tmdb = t.tmdb) AS movie_plays,
       (SELECT count(*) FROM e WHERE e.tmdb = t.tmdb) AS episode_plays,
       (SELECT count(DISTINCT account_id) FROM (SELECT * FROM m UNION ALL SELECT * FROM e) a
        WHERE a.tmdb = t.tmdb) AS accounts
FROM (SELECT tmdb FROM m INTERSECT SELECT tmdb FROM e) t
