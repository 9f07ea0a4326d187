SELECT strftime(o_orderdate, '%Y-%m') AS month,
  CAST(NULLIF(regexp_extract(o_orderpriority, '^([0-9])', 1), '') AS INTEGER) AS priority_no,
  upper(substr(o_orderpriority, 3)) AS priority_name,
  count(*) AS orders, sum(o_totalprice) AS revenue,
  max(date_diff('day', CAST(o_orderdate AS DATE), CAST(o_orderdate AS DATE) + 30)) AS horizon_days,
  min(abs(o_totalprice - 100000)) AS closest_to_100k,
  max(length(o_orderstatus || '-' || o_orderpriority)) AS label_len
FROM orders GROUP BY 1, 2, 3
