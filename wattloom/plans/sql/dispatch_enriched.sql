SELECT t AS interval_datetime, dispatch_date, region_id, duid, dispatch_mw, availability_mw,
       station_name, fuel_type, owner, registered_capacity_mw
FROM enriched
