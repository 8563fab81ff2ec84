-- Runs of one level per user, ordered by ts then level, over distinct play rows.
WITH p AS (SELECT DISTINCT * FROM play_log
           WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '' AND level IS NOT NULL),
e AS (SELECT TRY_CAST(userId AS INTEGER) AS user_id, ts, level, count(*) AS n FROM p GROUP BY 1, 2, 3),
o AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev_level FROM e),
s AS (SELECT *, sum(CASE WHEN prev_level IS NULL OR prev_level <> level THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY ts, level ROWS UNBOUNDED PRECEDING) AS run_no FROM o),
r AS (SELECT user_id, run_no, min(level) AS level, min(ts) AS first_ts, CAST(sum(n) AS BIGINT) AS plays
      FROM s GROUP BY 1, 2),
l AS (SELECT *, lead(first_ts) OVER (PARTITION BY user_id ORDER BY run_no) AS next_ts FROM r)
SELECT user_id, level, make_timestamp(first_ts * 1000) AS valid_from, make_timestamp(next_ts * 1000) AS valid_to,
       plays, next_ts IS NULL AS is_current
FROM l
