-- Daily level changes: the first play of each run after a user's first run.
WITH p AS (SELECT DISTINCT * FROM play_log
           WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '' AND level IS NOT NULL),
e AS (SELECT TRY_CAST(userId AS INTEGER) AS user_id, ts, level, count(*) AS n FROM p GROUP BY 1, 2, 3),
o AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev_level FROM e),
s AS (SELECT *, sum(CASE WHEN prev_level IS NULL OR prev_level <> level THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY ts, level ROWS UNBOUNDED PRECEDING) AS run_no FROM o),
r AS (SELECT user_id, run_no, min(level) AS level, min(ts) AS first_ts, CAST(sum(n) AS BIGINT) AS plays
      FROM s GROUP BY 1, 2),
l AS (SELECT *, lead(first_ts) OVER (PARTITION BY user_id ORDER BY run_no) AS next_ts FROM r),
c AS (SELECT user_id, level AS from_level, lead(level) OVER (PARTITION BY user_id ORDER BY run_no) AS to_level, next_ts FROM l)
SELECT CAST(make_timestamp(next_ts * 1000) AS DATE) AS day,
       count(*) FILTER (WHERE from_level = 'free' AND to_level = 'paid') AS upgrades,
       count(*) FILTER (WHERE from_level = 'paid' AND to_level = 'free') AS downgrades,
       count(*) FILTER (WHERE NOT (from_level IN ('free', 'paid') AND to_level IN ('free', 'paid'))) AS other_changes,
       count(DISTINCT user_id) AS users_changing
FROM c WHERE next_ts IS NOT NULL GROUP BY 1
