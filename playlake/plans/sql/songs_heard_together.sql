-- Per song, the ten songs that share most listening sessions with it.
WITH cat AS (
  SELECT path,
         json_extract_string(body, '$.artist_id') AS artist_id,
         json_extract_string(body, '$.artist_name') AS artist_name,
         json_extract_string(body, '$.song_id') AS song_id,
         json_extract_string(body, '$.title') AS title,
         TRY_CAST(json_extract(body, '$.duration') AS DOUBLE) AS duration
  FROM song_files),
h AS (
  SELECT DISTINCT CASE WHEN p.userId IS NULL OR p.userId = '' THEN '-' ELSE p.userId END AS u, p.sessionId AS s, c.song_id
  FROM play_log p
  JOIN cat c ON p.song = c.title AND p.artist = c.artist_name AND trunc(p.length) = trunc(c.duration)
  WHERE p.page = 'NextSong' AND p.ts IS NOT NULL AND c.song_id IS NOT NULL),
n AS (
  SELECT a.song_id, b.song_id AS partner_song_id, count(*) AS shared_sessions
  FROM h a JOIN h b ON a.u = b.u AND a.s = b.s AND a.song_id <> b.song_id GROUP BY ALL)
SELECT song_id, (row_number() OVER (PARTITION BY song_id ORDER BY shared_sessions DESC, partner_song_id))::INTEGER AS rank,
       partner_song_id, shared_sessions
FROM n QUALIFY rank <= 10
