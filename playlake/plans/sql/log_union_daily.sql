-- Per daily file: rows, first and last ts, rows whose UTC date is before the file's date.
SELECT source_file, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE CAST(make_timestamp(ts * 1000) AS DATE)
                              < CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})-events', 1) AS DATE)) AS late_rows
FROM play_log GROUP BY 1
