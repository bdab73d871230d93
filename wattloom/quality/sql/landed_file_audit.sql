WITH layouts(table_name, header, width, number_positions) AS (
    VALUES ('unit_dispatch_csv', 'interval_datetime,duid,region_id,dispatch_mw,availability_mw,fuel_type', 6, [4, 5]),
           ('region_demand_csv', 'interval_datetime,region_id,rrp,total_demand_mw,scheduled_generation_mw',
            5, [3, 4, 5]),
           ('reference_generators_csv', 'duid,station_name,fuel_type,region_id,registered_capacity_mw,owner', 6, [5])
), judged AS (
    SELECT *, [field FOR field IN list_select(fields, number_positions)
               IF field <> '' AND NOT regexp_full_match(field, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')] AS bad_numbers
    FROM split_lines
    JOIN layouts USING (table_name)
)
SELECT table_name, file_path, bool_or(line_no = 1 AND line_text = header) AS header_ok,
       count(*) FILTER (is_record) AS record_count,
       count(*) FILTER (line_no <> 1 AND NOT is_record) AS blank_lines,
       count(*) FILTER (is_record AND len(fields) < width) AS short_records,
       count(*) FILTER (is_record AND len(fields) > width) AS long_records,
       count(*) FILTER (is_record AND len(bad_numbers) > 0) AS bad_number_records
FROM judged
GROUP BY table_name, file_path
