-- Unlisted code values per coded field.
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
SELECT 'i94res' AS field, CAST(CAST(trunc(i94res) AS BIGINT) AS VARCHAR) AS code, count(*) AS records FROM i94_records WHERE i94res IS NOT NULL AND CAST(CAST(trunc(i94res) AS BIGINT) AS VARCHAR) NOT IN (SELECT code FROM codes WHERE format = 'i94cntyl') GROUP BY 2
UNION ALL
SELECT 'i94cit' AS field, CAST(CAST(trunc(i94cit) AS BIGINT) AS VARCHAR) AS code, count(*) AS records FROM i94_records WHERE i94cit IS NOT NULL AND CAST(CAST(trunc(i94cit) AS BIGINT) AS VARCHAR) NOT IN (SELECT code FROM codes WHERE format = 'i94cntyl') GROUP BY 2
UNION ALL
SELECT 'i94port' AS field, i94port AS code, count(*) AS records FROM i94_records WHERE i94port IS NOT NULL AND i94port NOT IN (SELECT code FROM codes WHERE format = '$i94prtl') GROUP BY 2
UNION ALL
SELECT 'i94addr' AS field, i94addr AS code, count(*) AS records FROM i94_records WHERE i94addr IS NOT NULL AND i94addr NOT IN (SELECT code FROM codes WHERE format = 'i94addrl') GROUP BY 2
UNION ALL
SELECT 'i94mode' AS field, CAST(CAST(trunc(i94mode) AS BIGINT) AS VARCHAR) AS code, count(*) AS records FROM i94_records WHERE i94mode IS NOT NULL AND CAST(CAST(trunc(i94mode) AS BIGINT) AS VARCHAR) NOT IN (SELECT code FROM codes WHERE format = 'i94model') GROUP BY 2
