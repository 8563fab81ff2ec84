-- Weekly retention of the listeners who first played in the same week.
WITH w AS (
  SELECT DISTINCT userId, date_trunc('week', make_timestamp(ts * 1000))::DATE AS week
  FROM play_log WHERE page = 'NextSong' AND userId <> ''),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY userId),
n AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, any_value(cohort_size) AS cohort_size,
       count(*) AS active_listeners, count(*) / any_value(cohort_size) AS retention
FROM w JOIN c USING (userId) JOIN n USING (cohort_week)
GROUP BY ALL
