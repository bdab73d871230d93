SELECT region_id,
       CAST(row_number() OVER (PARTITION BY region_id ORDER BY total_dispatch_mwh DESC, station_name) AS INTEGER)
           AS station_rank,
       station_name, unit_count, total_dispatch_mwh
FROM (
    SELECT region_id, station_name, count(DISTINCT duid) AS unit_count,
           CAST(round(CAST(sum(dispatch_mw) / 12 AS DECIMAL(30, 10)), 2) AS DOUBLE) AS total_dispatch_mwh
    FROM enriched
    WHERE region_id IS NOT NULL AND station_name IS NOT NULL AND dispatch_mw IS NOT NULL
    GROUP BY ALL
)
QUALIFY station_rank <= 10
