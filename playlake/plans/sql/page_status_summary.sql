-- Hits, listeners and sessions per page, status and authentication state.
SELECT page, status, auth, count(*) AS hits, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users,
       count(DISTINCT sessionId) AS sessions
FROM play_log GROUP BY 1, 2, 3
