WITH starters AS (
    SELECT * FROM reference_generators_scd2
    WHERE duid IS NOT NULL AND effective_from < effective_to
    QUALIFY row_number() OVER (
        PARTITION BY duid, effective_from
        ORDER BY effective_to DESC, station_name DESC NULLS LAST, fuel_type DESC NULLS LAST, region_id DESC NULLS LAST,
                 registered_capacity_mw DESC NULLS LAST, owner DESC NULLS LAST) = 1
), followed AS (
    SELECT *, lead(effective_from) OVER (PARTITION BY duid ORDER BY effective_from) AS next_start FROM starters
)
SELECT * EXCLUDE (next_start) REPLACE (least(effective_to, next_start) AS effective_to) FROM followed
UNION ALL
SELECT e.* REPLACE (f.effective_to AS effective_from, least(e.effective_to, f.next_start) AS effective_to)
FROM followed f
JOIN starters e
  ON e.duid = f.duid AND e.effective_from < f.effective_from AND f.effective_to < least(e.effective_to, f.next_start)
QUALIFY row_number() OVER (
    PARTITION BY f.duid, f.effective_from
    ORDER BY e.effective_to DESC, e.station_name DESC NULLS LAST, e.fuel_type DESC NULLS LAST,
             e.region_id DESC NULLS LAST, e.registered_capacity_mw DESC NULLS LAST, e.owner DESC NULLS LAST) = 1
