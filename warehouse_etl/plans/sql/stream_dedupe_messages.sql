SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", "timestampType" FROM kafka_records
