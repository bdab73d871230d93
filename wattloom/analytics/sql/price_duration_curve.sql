SELECT region_id, CAST(pct AS INTEGER) AS pct_of_time, prices[(pct * len(prices) + 99) // 100] AS rrp,
       len(prices) AS priced_count
FROM (
    SELECT region_id, list(rrp ORDER BY rrp DESC) AS prices, unnest(range(1, 101)) AS pct
    FROM demand
    WHERE rrp IS NOT NULL
    GROUP BY region_id
)
