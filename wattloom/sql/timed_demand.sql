-- Every bronze demand row with its parsed time t, null unless the text is a valid time.
SELECT *,
       CASE WHEN regexp_full_match(interval_datetime, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND interval_datetime NOT LIKE '0000%'
            THEN TRY_CAST(interval_datetime AS TIMESTAMP) END AS t
FROM region_demand_raw
