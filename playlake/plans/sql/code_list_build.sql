-- Entries of the value blocks of the label file, parsed from the whole text.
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
SELECT format, code, label FROM codes
