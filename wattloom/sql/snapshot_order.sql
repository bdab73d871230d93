-- Each snapshot's date with the dates of its neighbours.
SELECT ingestion_date,
       lag(ingestion_date) OVER (ORDER BY ingestion_date) AS previous_date,
       lead(ingestion_date) OVER (ORDER BY ingestion_date) AS next_date
FROM (SELECT DISTINCT ingestion_date FROM listed_units)
