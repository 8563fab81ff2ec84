-- Per (session, listener id): hits, segments split at gaps over 30 minutes, longest gap, first and last hit.
WITH g AS (SELECT sessionId, userId, ts,
                  ts - lag(ts) OVER (PARTITION BY sessionId, userId ORDER BY ts) AS gap
           FROM play_log WHERE ts IS NOT NULL)
SELECT sessionId, userId, count(*) AS hits, count(*) FILTER (WHERE gap > 1800000) + 1 AS segments,
       max(gap) / 1000.0 AS max_gap_seconds, min(ts) AS first_ts, max(ts) AS last_ts
FROM g GROUP BY 1, 2
