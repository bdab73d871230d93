-- Every landed line with its table, whether it is a record, and its unquoted fields.
SELECT *, line_no <> 1 AND NOT regexp_full_match(line_text, ' *') AS is_record,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',((?:[^",]|"[^"]*"?)*)', 1)] AS fields
FROM (
    SELECT 'unit_dispatch_csv' AS table_name, * FROM unit_dispatch_csv
    UNION ALL SELECT 'region_demand_csv', * FROM region_demand_csv
    UNION ALL SELECT 'reference_generators_csv', * FROM reference_generators_csv
)
