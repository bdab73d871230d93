WITH marked AS (
    SELECT *, if(lag(availability_mw) OVER w <= 0 AND t - lag(t) OVER w <= INTERVAL 5 MINUTE, 0, 1) AS starts,
           min(if(availability_mw > 0, t, NULL)) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_offer
    FROM dispatch
    WINDOW w AS (PARTITION BY duid ORDER BY t)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY duid ORDER BY t) AS spell FROM marked
)
SELECT duid, min(t) AS first_interval, max(t) AS last_interval, count(*) AS interval_count,
       min(next_offer) AS next_available_interval
FROM numbered
WHERE availability_mw <= 0
GROUP BY duid, spell
