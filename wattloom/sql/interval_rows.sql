-- Both bronze interval tables under common column names.
SELECT 'unit_dispatch_raw' AS table_name, interval_datetime, t, duid AS entity_id, dispatch_mw AS measure,
       ingestion_date, source_file_name, ingested_at
FROM timed_dispatch
UNION ALL
SELECT 'region_demand_raw', interval_datetime, t, region_id, rrp, ingestion_date, source_file_name, ingested_at
FROM timed_demand
