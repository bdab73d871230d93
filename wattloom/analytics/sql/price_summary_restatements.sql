SELECT as_of_date, region_id, count(*) AS interval_count, avg(rrp) AS avg_rrp, min(rrp) AS min_rrp, max(rrp) AS max_rrp,
       count(*) FILTER (rrp >= 17500) AS count_intervals_at_price_cap,
       count(*) FILTER (rrp < 0) AS count_intervals_negative_price
FROM (
    SELECT *
    FROM timed_demand
    JOIN (SELECT DISTINCT ingestion_date AS as_of_date FROM region_demand_raw) ON ingestion_date <= as_of_date
    WHERE t IS NOT NULL AND region_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of_date, region_id, t ORDER BY ingested_at DESC, rrp DESC NULLS LAST) = 1
)
GROUP BY ALL
