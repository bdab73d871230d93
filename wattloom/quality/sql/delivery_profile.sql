SELECT table_name, ingestion_date, CAST(ingestion_date - CAST(t AS DATE) AS INTEGER) AS lag_days,
       count(*) AS row_count, count(DISTINCT source_file_name) AS file_count,
       count(*) - count(measure) AS null_measure_rows,
       count(DISTINCT (entity_id, t)) FILTER (has_key AND first_sent = ingestion_date) AS new_keys,
       count(DISTINCT (entity_id, t)) FILTER (has_key AND first_sent < ingestion_date) AS resent_keys
FROM (
    SELECT *, t IS NOT NULL AND entity_id IS NOT NULL AS has_key,
           min(ingestion_date) OVER (PARTITION BY table_name, entity_id, t) AS first_sent
    FROM interval_rows
)
GROUP BY ALL
