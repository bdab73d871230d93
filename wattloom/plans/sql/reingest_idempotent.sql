SELECT ingestion_date, source_file_name, count(*) AS row_count, count(DISTINCT ingested_at) AS load_count,
       max(ingested_at) AS last_ingested_at, sum(dispatch_mw) AS sum_dispatch_mw
FROM (
    SELECT * FROM unit_dispatch_raw
    QUALIFY ingestion_date <> DATE '2025-01-02'
         OR ingested_at = max(ingested_at) OVER (PARTITION BY ingestion_date, source_file_name)
)
GROUP BY ALL
