SELECT event_type, count(*) AS n, sum(v) AS total, max(k) AS max_k, sum(value) AS map_total FROM (
  SELECT event_type, CAST(json_extract_string(props, '$.k') AS INTEGER) AS k, value, unnest([value, value * 2]) AS v FROM events)
GROUP BY event_type
