-- The catalogue song nearest in length for plays without an exact match.
WITH cat AS (
  SELECT path,
         json_extract_string(body, '$.artist_id') AS artist_id,
         json_extract_string(body, '$.artist_name') AS artist_name,
         json_extract_string(body, '$.song_id') AS song_id,
         json_extract_string(body, '$.title') AS title,
         TRY_CAST(json_extract(body, '$.duration') AS DOUBLE) AS duration
  FROM song_files),
p AS (
  SELECT artist, song, length, count(*) AS plays FROM play_log p
  WHERE page = 'NextSong' AND ts IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM cat c WHERE p.song = c.title AND p.artist = c.artist_name AND trunc(p.length) = trunc(c.duration)
      AND c.song_id IS NOT NULL)
  GROUP BY ALL),
r AS (
  SELECT p.*, c.song_id, c.artist_id, c.duration - p.length AS duration_gap,
         row_number() OVER (PARTITION BY p.artist, p.song, p.length
                            ORDER BY abs(c.duration - p.length) NULLS LAST, c.song_id, c.artist_id NULLS LAST, c.duration) AS n
  FROM p LEFT JOIN cat c ON lower(trim(p.song, ' ')) = lower(trim(c.title, ' '))
    AND lower(trim(p.artist, ' ')) = lower(trim(c.artist_name, ' '))
    AND c.song_id IS NOT NULL AND c.duration IS NOT NULL AND p.length IS NOT NULL)
SELECT artist, song, length, plays, song_id, artist_id, duration_gap FROM r WHERE n = 1
