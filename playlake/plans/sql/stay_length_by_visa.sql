-- Stay lengths by visa group and travel mode.
SELECT CAST(trunc(i94visa) AS INTEGER) AS i94visa, CAST(trunc(i94mode) AS INTEGER) AS i94mode, count(*) AS records,
       count(depdate) AS with_departure, count(*) FILTER (WHERE depdate - arrdate < 0) AS negative_stays,
       avg(CASE WHEN depdate - arrdate >= 0 THEN depdate - arrdate END) AS mean_stay,
       max(CASE WHEN depdate - arrdate >= 0 THEN depdate - arrdate END) AS max_stay
FROM i94_records GROUP BY 1, 2
