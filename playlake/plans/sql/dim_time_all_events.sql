-- One row per distinct event second over all log rows, with UTC calendar parts.
WITH s AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS t FROM play_log WHERE ts IS NOT NULL)
SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day, CAST(weekofyear(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) AS INTEGER) AS weekday FROM s
