SELECT table_name, interval_datetime, entity_id,
       CASE WHEN coalesce(interval_datetime, '') = '' THEN 'missing_time'
            WHEN t IS NULL THEN 'bad_time' ELSE 'missing_key' END AS reason,
       source_file_name, ingested_at
FROM interval_rows
WHERE t IS NULL OR entity_id IS NULL
