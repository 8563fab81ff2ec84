-- Cleaned arrivals per month and country of residence.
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
          FROM ent),
clean AS (
  SELECT r.cicid, CAST(trunc(r.i94yr) AS INTEGER) AS year, CAST(trunc(r.i94mon) AS INTEGER) AS month,
         c.label AS origin_country, r.i94port, p.label AS city_port_name, r.i94addr AS state_code,
         s.label AS dest_state_name
  FROM i94_records r
  JOIN codes s ON s.format = 'i94addrl' AND s.code = r.i94addr
  JOIN codes p ON p.format = '$i94prtl' AND p.code = r.i94port
  LEFT JOIN codes c ON c.format = 'i94cntyl' AND c.code = CAST(CAST(trunc(r.i94res) AS BIGINT) AS VARCHAR)
  WHERE r.i94addr IS NOT NULL AND r.i94res IS NOT NULL)
SELECT year, month, origin_country, count(*) AS arrivals, count(DISTINCT cicid) AS distinct_records,
       count(DISTINCT i94port) AS ports
FROM clean GROUP BY 1, 2, 3
