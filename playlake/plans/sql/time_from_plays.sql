-- One row per play by a listener, keyed by epoch-second text.
WITH s AS (SELECT ts // 1000 AS sec, make_timestamp((ts // 1000) * 1000000) AS t FROM play_log
           WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '')
SELECT CAST(sec AS VARCHAR) AS timestamp, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day, CAST(weekofyear(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) AS INTEGER) AS weekday FROM s
