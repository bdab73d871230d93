SELECT duid,
       CASE WHEN first_listed IS NULL THEN 'unknown_unit'
            WHEN t < first_listed THEN 'before_first_version' ELSE 'not_listed_then' END AS reason,
       count(*) AS interval_count, min(t) AS first_interval, max(t) AS last_interval,
       sum(dispatch_mw) / 12 AS dispatch_mwh
FROM enriched
LEFT JOIN (SELECT duid, min(effective_from) AS first_listed FROM reference_generators_scd2 GROUP BY duid) USING (duid)
WHERE NOT matched
GROUP BY ALL
