SELECT topic, "partition", "offset", count(*) AS copies,
  count(DISTINCT (key, value, "timestamp", "timestampType")) = 1 AS identical
FROM kafka_records GROUP BY topic, "partition", "offset" HAVING count(*) > 1
