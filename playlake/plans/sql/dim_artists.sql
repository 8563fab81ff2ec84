-- Distinct artist attribute sets of catalogue records with an artist id.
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
  FROM song_files)
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM cat WHERE artist_id IS NOT NULL
