WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM kafka_records),
r AS (SELECT topic, "partition", count(*) AS rows, min("timestamp") AS first_ts, max("timestamp") AS last_ts FROM kafka_records GROUP BY ALL)
SELECT m.topic, m."partition", count(*) AS messages, any_value(r.rows) AS rows, min(m."offset") AS min_offset, max(m."offset") AS max_offset,
  any_value(r.first_ts) AS first_ts, any_value(r.last_ts) AS last_ts, count(*) FILTER (WHERE m.key IS NULL) AS null_keys,
  CAST(sum(coalesce(octet_length(m.value), 0)) AS BIGINT) AS value_bytes
FROM m JOIN r ON r.topic = m.topic AND r."partition" = m."partition" GROUP BY m.topic, m."partition"
