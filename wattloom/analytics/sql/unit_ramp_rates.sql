SELECT a.duid, count(*) AS step_count,
       max(b.dispatch_mw - a.dispatch_mw) AS max_change_mw, min(b.dispatch_mw - a.dispatch_mw) AS min_change_mw,
       avg(abs(b.dispatch_mw - a.dispatch_mw)) AS avg_abs_change_mw,
       count(*) FILTER (a.dispatch_mw <= 0 AND b.dispatch_mw > 0) AS start_count,
       count(*) FILTER (a.dispatch_mw > 0 AND b.dispatch_mw <= 0) AS stop_count
FROM dispatch a
JOIN dispatch b ON b.duid = a.duid AND b.t = a.t + INTERVAL 5 MINUTE
WHERE a.dispatch_mw IS NOT NULL AND b.dispatch_mw IS NOT NULL
GROUP BY ALL
