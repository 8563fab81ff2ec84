-- Plays per UTC day and level: listeners, plays, sessions, listening hours.
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, level,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users, count(*) AS plays,
       count(DISTINCT sessionId) AS sessions, sum(length) / 3600.0 AS listening_hours
FROM play_log WHERE page = 'NextSong' GROUP BY 1, 2
