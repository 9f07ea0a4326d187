SELECT o_orderstatus AS part, count(*) AS row_count, sum(o_totalprice) AS revenue FROM orders
WHERE o_orderstatus = 'F' OR (o_orderstatus IS DISTINCT FROM 'F' AND o_orderstatus IS DISTINCT FROM 'P') OR (o_orderstatus = 'P' AND o_orderpriority = '1-URGENT')
GROUP BY o_orderstatus
UNION ALL SELECT 'urgent', count(*), CAST(NULL AS DOUBLE) FROM orders WHERE o_orderpriority = '1-URGENT'
UNION ALL SELECT 'low', count(*), CAST(NULL AS DOUBLE) FROM orders WHERE o_orderpriority = '5-LOW'
