SELECT payload, source_system, entity, source_file, ingestion_ts, ingestion_date, batch_id
FROM (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind FROM bronze_log
) b
WHERE kind IS NULL OR kind <> 'OBJECT'
