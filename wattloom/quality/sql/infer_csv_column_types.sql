WITH cells AS (
    SELECT table_name, file_path, column_position, fields[column_position] AS cell
    FROM (
        SELECT *, CAST(unnest(range(1, if(table_name = 'unit_dispatch_csv', 7, 6))) AS INTEGER) AS column_position
        FROM split_lines
        WHERE is_record AND table_name <> 'reference_generators_csv'
    )
), kinds AS (
    SELECT *, CASE WHEN coalesce(cell, '') = '' THEN 'empty'
                   WHEN regexp_full_match(cell, '[+-]?\d+') THEN 'integer'
                   WHEN regexp_full_match(cell, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN 'decimal'
                   WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                        AND cell NOT LIKE '0000%' AND TRY_CAST(cell AS TIMESTAMP) IS NOT NULL THEN 'timestamp'
                   ELSE 'other' END AS kind
    FROM cells
)
SELECT table_name, file_path, column_position,
       count(*) FILTER (kind = 'empty') AS empty_values, count(*) FILTER (kind = 'integer') AS integer_values,
       count(*) FILTER (kind = 'decimal') AS decimal_values, count(*) FILTER (kind = 'timestamp') AS timestamp_values,
       count(*) FILTER (kind = 'other') AS other_values,
       CASE WHEN bool_and(kind = 'integer') FILTER (kind <> 'empty') THEN 'integer'
            WHEN bool_and(kind IN ('integer', 'decimal')) FILTER (kind <> 'empty') THEN 'double'
            WHEN bool_and(kind = 'timestamp') FILTER (kind <> 'empty') THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM kinds
GROUP BY table_name, file_path, column_position
