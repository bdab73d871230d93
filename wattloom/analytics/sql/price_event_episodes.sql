WITH labelled AS (
    SELECT *, CASE WHEN rrp >= 17500 THEN 'price_cap' WHEN rrp < 0 THEN 'negative' END AS event_type FROM demand
), marked AS (
    SELECT *, if(lag(event_type) OVER w = event_type AND t - lag(t) OVER w <= INTERVAL 5 MINUTE, 0, 1) AS starts
    FROM labelled
    WINDOW w AS (PARTITION BY region_id ORDER BY t)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY region_id ORDER BY t) AS episode FROM marked
)
SELECT region_id, event_type, min(t) AS first_interval, max(t) AS last_interval, count(*) AS interval_count,
       min(rrp) AS min_rrp, max(rrp) AS max_rrp, avg(rrp) AS avg_rrp
FROM numbered
WHERE event_type IS NOT NULL
GROUP BY region_id, event_type, episode
