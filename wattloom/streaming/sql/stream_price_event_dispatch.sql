SELECT DISTINCT region_id, t AS interval_datetime, duid, dispatch_mw, rrp,
       if(rrp < 0, 'negative', 'price_cap') AS event_type
FROM timed_dispatch
JOIN timed_demand USING (region_id, t)
WHERE duid IS NOT NULL AND dispatch_mw > 0 AND (rrp >= 17500 OR rrp < 0)
