SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, count(*) AS messages,
  CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes FROM kafka_records GROUP BY 1, 2
