SELECT entity, source_file, COUNT(DISTINCT batch_id) AS runs, COUNT(*) AS rows,
       MIN(ingestion_ts) AS first_ingested, MAX(ingestion_ts) AS last_ingested
FROM bronze_log GROUP BY entity, source_file HAVING COUNT(DISTINCT batch_id) >= 2
