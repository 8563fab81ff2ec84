-- One fact row per admission that cleaning keeps.
WITH lbl AS (SELECT string_agg(COALESCE(text, ''), chr(10) ORDER BY line_no) AS s FROM sas_label_lines),
nc AS (SELECT regexp_replace(s, '/\*[\s\S]*?\*/', '', 'g') AS s FROM lbl),
st AS (SELECT unnest(regexp_extract_all(s, '((?:[^;'']|''(?:[^'']|'''')*'')*);', 1)) AS stmt FROM nc),
blk AS (SELECT regexp_extract(stmt, '(?i)^\s*value\s+(\S+)', 1) AS format, stmt FROM st),
ent AS (SELECT format,
               unnest(regexp_extract_all(stmt, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*(''(?:[^'']|'''')*'')', 1)) AS code,
               unnest(regexp_extract_all(stmt, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*(''(?:[^'']|'''')*'')', 2)) AS label
        FROM blk WHERE format <> ''),
codes AS (SELECT format, trim(regexp_replace(code, '^''(.*)''$', '\1'), ' ' || chr(9)) AS code,
                 trim(replace(regexp_replace(label, '^''(.*)''$', '\1'), '''''', ''''), ' ') AS label
          FROM ent)
SELECT DISTINCT r.cicid, DATE '1960-01-01' + CAST(r.arrdate AS INTEGER) AS arrival_date,
       DATE '1960-01-01' + CAST(r.depdate AS INTEGER) AS departure_date,
       CAST(r.depdate AS INTEGER) - CAST(r.arrdate AS INTEGER) AS stay_days,
       CAST(r.i94yr AS INTEGER) AS year, CAST(r.i94mon AS INTEGER) AS month,
       CAST(r.i94res AS INTEGER) AS residence_code, CAST(r.i94cit AS INTEGER) AS citizenship_code,
       r.i94port AS port_code, r.i94addr AS state_code, CAST(r.i94mode AS INTEGER) AS travel_mode,
       CAST(r.i94visa AS INTEGER) AS visa_group, CAST(r.i94bir AS INTEGER) AS age, r.visatype AS visa_type
FROM i94_records r
JOIN codes s ON s.format = 'i94addrl' AND s.code = r.i94addr
JOIN codes p ON p.format = '$i94prtl' AND p.code = r.i94port
WHERE r.i94res IS NOT NULL
