-- Every record with the label of each coded field.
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
SELECT r.cicid, r.i94res, a.label AS residence_country, r.i94cit, b.label AS citizenship_country,
       r.i94port, p.label AS city_port_name, r.i94addr, s.label AS dest_state_name, r.i94mode, m.label AS travel_mode
FROM i94_records r
LEFT JOIN codes a ON a.format = 'i94cntyl' AND a.code = CAST(CAST(trunc(r.i94res) AS BIGINT) AS VARCHAR)
LEFT JOIN codes b ON b.format = 'i94cntyl' AND b.code = CAST(CAST(trunc(r.i94cit) AS BIGINT) AS VARCHAR)
LEFT JOIN codes p ON p.format = '$i94prtl' AND p.code = r.i94port
LEFT JOIN codes s ON s.format = 'i94addrl' AND s.code = r.i94addr
LEFT JOIN codes m ON m.format = 'i94model' AND m.code = CAST(CAST(trunc(r.i94mode) AS BIGINT) AS VARCHAR)
