-- Plays with no catalogue record on title, artist and whole seconds, grouped for backfill.
WITH cat AS (
  SELECT path,
         TRY_CAST(json_extract(body, '$.num_songs') AS INTEGER) AS num_songs,
         json_extract_string(body, '$.artist_id') AS artist_id,
         json_extract_string(body, '$.artist_name') AS artist_name,
         TRY_CAST(json_extract(body, '$.artist_latitude') AS DOUBLE) AS artist_latitude,
         TRY_CAST(json_extract(body, '$.artist_longitude') AS DOUBLE) AS artist_longitude,
         json_extract_string(body, '$.artist_location') AS artist_location,
         json_extract_string(body, '$.song_id') AS song_id,
         json_extract_string(body, '$.title') AS title,
         TRY_CAST(json_extract(body, '$.duration') AS DOUBLE) AS duration,
         TRY_CAST(json_extract(body, '$.year') AS INTEGER) AS year
  FROM song_files),
p AS (SELECT * FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL),
u AS (SELECT p.* FROM p WHERE NOT EXISTS (
        SELECT 1 FROM cat c WHERE c.song_id IS NOT NULL AND c.title = p.song AND c.artist_name = p.artist
                              AND trunc(c.duration) = trunc(p.length)))
SELECT artist, song, CAST(trunc(length) AS BIGINT) AS length_seconds, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS distinct_users
FROM u GROUP BY 1, 2, 3
