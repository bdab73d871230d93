WITH judged AS (
    SELECT ingestion_date, if(duid IS NULL, NULL, t) AS t FROM timed_dispatch
), cutoffs AS (
    SELECT ingestion_date,
           (SELECT max(t) FROM judged earlier WHERE earlier.ingestion_date < d.ingestion_date) - INTERVAL 24 HOUR
               AS cutoff
    FROM (SELECT DISTINCT ingestion_date FROM judged) d
)
SELECT ingestion_date, cutoff, count(t) - count(*) FILTER (t < cutoff) AS on_time_rows,
       count(*) FILTER (t < cutoff) AS late_rows, count(*) - count(t) AS invalid_rows
FROM judged
JOIN cutoffs USING (ingestion_date)
GROUP BY ALL
