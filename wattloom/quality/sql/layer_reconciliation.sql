WITH counts AS (
    SELECT dispatch_date,
           count(*) FILTER (layer = 'bronze') AS bronze_rows,
           count(*) FILTER (layer = 'bronze' AND flag) AS rejected_rows,
           count(*) FILTER (layer = 'silver') AS silver_rows,
           count(*) FILTER (layer = 'view' AND flag) AS unmatched_rows,
           count(*) FILTER (layer = 'view') AS enriched_rows
    FROM (
        SELECT 'bronze' AS layer, CAST(t AS DATE) AS dispatch_date, t IS NULL OR duid IS NULL AS flag
        FROM timed_dispatch
        UNION ALL SELECT 'silver', dispatch_date, false FROM dispatch
        UNION ALL SELECT 'view', dispatch_date, NOT matched FROM enriched
    )
    GROUP BY ALL
)
SELECT dispatch_date, bronze_rows, rejected_rows, bronze_rows - rejected_rows - silver_rows AS duplicate_rows,
       silver_rows, unmatched_rows, enriched_rows, enriched_rows = silver_rows AS conserved
FROM counts
