-- Per (session, listener id as stored): hits, plays, distinct songs, span, listening seconds.
SELECT sessionId, userId, count(*) AS hits, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT (artist, song)) FILTER (WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL) AS distinct_songs,
       min(ts) AS first_ts, max(ts) AS last_ts,
       COALESCE(sum(length) FILTER (WHERE page = 'NextSong'), 0) AS listening_seconds, max(itemInSession) AS max_item
FROM play_log GROUP BY 1, 2
