WITH spans AS (
    SELECT duid, effective_from, effective_to, count(*) AS row_count FROM reference_generators_scd2 GROUP BY ALL
)
SELECT * FROM (
    SELECT duid, effective_from, effective_to,
           CASE WHEN duid IS NULL THEN 'null_duid'
                WHEN effective_from >= effective_to THEN 'empty_window'
                WHEN (SELECT sum(b.row_count) FROM spans b
                      WHERE b.duid = a.duid
                        AND greatest(a.effective_from, b.effective_from) < least(a.effective_to, b.effective_to)) > 1
                THEN 'overlap' END AS problem,
           row_count
    FROM spans a
)
WHERE problem IS NOT NULL
