SELECT *, CAST(sum(row_count) OVER (PARTITION BY table_name, archive_year) AS BIGINT) AS year_row_count
FROM (
    SELECT table_name, ingestion_date, CAST(year(ingestion_date) AS INTEGER) AS archive_year,
           count(*) AS row_count, count(DISTINCT source_file_name) AS file_count
    FROM interval_rows
    WHERE year(ingestion_date) < (SELECT year(max(ingestion_date)) FROM interval_rows)
    GROUP BY ALL
)
