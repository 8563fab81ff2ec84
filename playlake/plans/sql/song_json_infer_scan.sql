-- Distinct song records over the union of all keys.
SELECT DISTINCT json_extract_string(body, '$.artist_id') AS artist_id,
       TRY_CAST(json_extract(body, '$.artist_latitude') AS DOUBLE) AS artist_latitude,
       json_extract_string(body, '$.artist_location') AS artist_location,
       TRY_CAST(json_extract(body, '$.artist_longitude') AS DOUBLE) AS artist_longitude,
       json_extract_string(body, '$.artist_mbid') AS artist_mbid,
       json_extract_string(body, '$.artist_name') AS artist_name,
       TRY_CAST(json_extract(body, '$.duration') AS DOUBLE) AS duration,
       TRY_CAST(json_extract(body, '$.num_songs') AS BIGINT) AS num_songs,
       json_extract_string(body, '$.song_id') AS song_id,
       json_extract_string(body, '$.title') AS title,
       TRY_CAST(json_extract(body, '$.year') AS BIGINT) AS year
FROM song_files
