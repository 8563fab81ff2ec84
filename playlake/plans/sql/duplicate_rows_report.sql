-- Rows, distinct rows, distinct events and distinct bodies per input table.
SELECT 'play_log' AS table_name, (SELECT count(*) FROM play_log) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM play_log)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM play_log)) AS distinct_events,
       CAST(NULL AS BIGINT) AS distinct_bodies
UNION ALL
SELECT 'song_files', (SELECT count(*) FROM song_files), (SELECT count(*) FROM (SELECT DISTINCT * FROM song_files)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM song_files)), (SELECT count(DISTINCT body) FROM song_files)
UNION ALL
SELECT 'i94_records', (SELECT count(*) FROM i94_records), (SELECT count(*) FROM (SELECT DISTINCT * FROM i94_records)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM i94_records)), NULL
UNION ALL
SELECT 'sas_label_lines', (SELECT count(*) FROM sas_label_lines),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sas_label_lines)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sas_label_lines)), NULL
