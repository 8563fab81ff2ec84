-- Summary statistics of each double column, exact quartiles.
SELECT 'cicid' AS column_name, count(CASE WHEN NOT isnan("cicid") THEN "cicid" END) AS count, avg(CASE WHEN NOT isnan("cicid") THEN "cicid" END) AS mean, stddev_samp(CASE WHEN NOT isnan("cicid") THEN "cicid" END) AS std,
       min(CASE WHEN NOT isnan("cicid") THEN "cicid" END) AS min, quantile_cont(CASE WHEN NOT isnan("cicid") THEN "cicid" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan("cicid") THEN "cicid" END, 0.5) AS q50,
       quantile_cont(CASE WHEN NOT isnan("cicid") THEN "cicid" END, 0.75) AS q75, max(CASE WHEN NOT isnan("cicid") THEN "cicid" END) AS max FROM i94_records
UNION ALL
SELECT 'i94yr' AS column_name, count(CASE WHEN NOT isnan("i94yr") THEN "i94yr" END) AS count, avg(CASE WHEN NOT isnan("i94yr") THEN "i94yr" END) AS mean, stddev_samp(CASE WHEN NOT isnan("i94yr") THEN "i94yr" END) AS std,
       min(CASE WHEN NOT isnan("i94yr") THEN "i94yr" END) AS min, quantile_cont(CASE WHEN NOT isnan("i94yr") THEN "i94yr" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan("i94yr") THEN "i94yr" END, 0.5) AS q50,
       quantile_cont(CASE WHEN NOT isnan("i94yr") THEN "i94yr" END, 0.75) AS q75, max(CASE WHEN NOT isnan("i94yr") THEN "i94yr" END) AS max FROM i94_records
UNION ALL
SELECT 'i94mon' AS column_name, count(CASE WHEN NOT isnan("i94mon") THEN "i94mon" END) AS count, avg(CASE WHEN NOT isnan("i94mon") THEN "i94mon" END) AS mean, stddev_samp(CASE WHEN NOT isnan("i94mon") THEN "i94mon" END) AS std,
       min(CASE WHEN NOT isnan("i94mon") THEN "i94mon" END) AS min, quantile_cont(CASE WHEN NOT isnan("i94mon") THEN "i94mon" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan("i94mon") THEN "i94mon" END, 0.5) AS q50,
       quantile_cont(CASE WHEN NOT isnan("i94mon") THEN "i94mon" END, 0.75) AS q75, max(CASE WHEN NOT isnan("i94mon") THEN "i94mon" END) AS max FROM i94_records
UNION ALL
SELECT 'i94cit' AS column_name, count(CASE WHEN NOT isnan("i94cit") THEN "i94cit" END) AS count, avg(CASE WHEN NOT isnan("i94cit") THEN "i94cit" END) AS mean, stddev_samp(CASE WHEN NOT isnan("i94cit") THEN "i94cit" END) AS std,
       min(CASE WHEN NOT isnan("i94cit") THEN "i94cit" END) AS min, quantile_cont(CASE WHEN NOT isnan("i94cit") THEN "i94cit" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan("i94cit") THEN "i94cit" END, 0.5) AS q50,
       quantile_cont(CASE WHEN NOT isnan("i94cit") THEN "i94cit" END, 0.75) AS q75, max(CASE WHEN NOT isnan("i94cit") THEN "i94cit" END) AS max FROM i94_records
UNION ALL
SELECT 'i94res' AS column_name, count(CASE WHEN NOT isnan("i94res") THEN "i94res" END) AS count, avg(CASE WHEN NOT isnan("i94res") THEN "i94res" END) AS mean, stddev_samp(CASE WHEN NOT isnan("i94res") THEN "i94res" END) AS std,
       min(CASE WHEN NOT isnan("i94res") THEN "i94res" END) AS min, quantile_cont(CASE WHEN NOT isnan("i94res") THEN "i94res" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan("i94res") THEN "i94res" END, 0.5) AS q50,
       quantile_cont(CASE WHEN NOT isnan("i94res") THEN "i94res" END, 0.75) AS q75, max(CASE WHEN NOT isnan("i94res") THEN "i94res" END) AS max FROM i94_records
UNION ALL
SELECT 'arrdate' AS column_name, count(CASE WHEN NOT isnan("arrdate") THEN "arrdate" END) AS count, avg(CASE WHEN NOT isnan("arrdate") THEN "arrdate" END) AS mean, stddev_samp(CASE WHEN NOT isnan("arrdate") THEN "arrdate" END) AS std,
       min(CASE WHEN NOT isnan("arrdate") THEN "arrdate" END) AS min, quantile_cont(CASE WHEN NOT isnan("arrdate") THEN "arrdate" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan("arrdate") THEN "arrdate" END, 0.5) AS q50,
       quantile_cont(CASE WHEN NOT isnan("arrdate") THEN "arrdate" END, 0.75) AS q75, max(CASE WHEN NOT isnan("arrdate") THEN "arrdate" END) AS max FROM i94_records
UNION ALL
SELECT 'i94mode' AS column_name, count(CASE WHEN NOT isnan("i94mode") THEN "i94mode" END) AS count, avg(CASE WHEN NOT isnan("i94mode") THEN "i94mode" END) AS mean, stddev_samp(CASE WHEN NOT isnan("i94mode") THEN "i94mode" END) AS std,
       min(CASE WHEN NOT isnan("i94mode") THEN "i94mode" END) AS min, quantile_cont(CASE WHEN NOT isnan("i94mode") THEN "i94mode" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan("i94mode") THEN "i94mode" END, 0.5) AS q50,
       quantile_cont(CASE WHEN NOT isnan("i94mode") THEN "i94mode" END, 0.75) AS q75, max(CASE WHEN NOT isnan("i94mode") THEN "i94mode" END) AS max FROM i94_records
UNION ALL
SELECT 'depdate' AS column_name, count(CASE WHEN NOT isnan("depdate") THEN "depdate" END) AS count, avg(CASE WHEN NOT isnan("depdate") THEN "depdate" END) AS mean, stddev_samp(CASE WHEN NOT isnan("depdate") THEN "depdate" END) AS std,
       min(CASE WHEN NOT isnan("depdate") THEN "depdate" END) AS min, quantile_cont(CASE WHEN NOT isnan("depdate") THEN "depdate" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan("depdate") THEN "depdate" END, 0.5) AS q50,
       quantile_cont(CASE WHEN NOT isnan("depdate") THEN "depdate" END, 0.75) AS q75, max(CASE WHEN NOT isnan("depdate") THEN "depdate" END) AS max FROM i94_records
UNION ALL
SELECT 'i94bir' AS column_name, count(CASE WHEN NOT isnan("i94bir") THEN "i94bir" END) AS count, avg(CASE WHEN NOT isnan("i94bir") THEN "i94bir" END) AS mean, stddev_samp(CASE WHEN NOT isnan("i94bir") THEN "i94bir" END) AS std,
       min(CASE WHEN NOT isnan("i94bir") THEN "i94bir" END) AS min, quantile_cont(CASE WHEN NOT isnan("i94bir") THEN "i94bir" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan("i94bir") THEN "i94bir" END, 0.5) AS q50,
       quantile_cont(CASE WHEN NOT isnan("i94bir") THEN "i94bir" END, 0.75) AS q75, max(CASE WHEN NOT isnan("i94bir") THEN "i94bir" END) AS max FROM i94_records
UNION ALL
SELECT 'i94visa' AS column_name, count(CASE WHEN NOT isnan("i94visa") THEN "i94visa" END) AS count, avg(CASE WHEN NOT isnan("i94visa") THEN "i94visa" END) AS mean, stddev_samp(CASE WHEN NOT isnan("i94visa") THEN "i94visa" END) AS std,
       min(CASE WHEN NOT isnan("i94visa") THEN "i94visa" END) AS min, quantile_cont(CASE WHEN NOT isnan("i94visa") THEN "i94visa" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan("i94visa") THEN "i94visa" END, 0.5) AS q50,
       quantile_cont(CASE WHEN NOT isnan("i94visa") THEN "i94visa" END, 0.75) AS q75, max(CASE WHEN NOT isnan("i94visa") THEN "i94visa" END) AS max FROM i94_records
UNION ALL
SELECT 'count' AS column_name, count(CASE WHEN NOT isnan("count") THEN "count" END) AS count, avg(CASE WHEN NOT isnan("count") THEN "count" END) AS mean, stddev_samp(CASE WHEN NOT isnan("count") THEN "count" END) AS std,
       min(CASE WHEN NOT isnan("count") THEN "count" END) AS min, quantile_cont(CASE WHEN NOT isnan("count") THEN "count" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan("count") THEN "count" END, 0.5) AS q50,
       quantile_cont(CASE WHEN NOT isnan("count") THEN "count" END, 0.75) AS q75, max(CASE WHEN NOT isnan("count") THEN "count" END) AS max FROM i94_records
UNION ALL
SELECT 'biryear' AS column_name, count(CASE WHEN NOT isnan("biryear") THEN "biryear" END) AS count, avg(CASE WHEN NOT isnan("biryear") THEN "biryear" END) AS mean, stddev_samp(CASE WHEN NOT isnan("biryear") THEN "biryear" END) AS std,
       min(CASE WHEN NOT isnan("biryear") THEN "biryear" END) AS min, quantile_cont(CASE WHEN NOT isnan("biryear") THEN "biryear" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan("biryear") THEN "biryear" END, 0.5) AS q50,
       quantile_cont(CASE WHEN NOT isnan("biryear") THEN "biryear" END, 0.75) AS q75, max(CASE WHEN NOT isnan("biryear") THEN "biryear" END) AS max FROM i94_records
UNION ALL
SELECT 'admnum' AS column_name, count(CASE WHEN NOT isnan("admnum") THEN "admnum" END) AS count, avg(CASE WHEN NOT isnan("admnum") THEN "admnum" END) AS mean, stddev_samp(CASE WHEN NOT isnan("admnum") THEN "admnum" END) AS std,
       min(CASE WHEN NOT isnan("admnum") THEN "admnum" END) AS min, quantile_cont(CASE WHEN NOT isnan("admnum") THEN "admnum" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan("admnum") THEN "admnum" END, 0.5) AS q50,
       quantile_cont(CASE WHEN NOT isnan("admnum") THEN "admnum" END, 0.75) AS q75, max(CASE WHEN NOT isnan("admnum") THEN "admnum" END) AS max FROM i94_records
