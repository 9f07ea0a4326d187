WITH building_keys AS (SELECT c_custkey AS k FROM customer WHERE c_mktsegment = 'BUILDING'),
urgent_keys AS (SELECT o_custkey AS k FROM orders WHERE o_orderpriority = '1-URGENT')
SELECT 'union' AS op, count(*) AS keys FROM (SELECT k FROM building_keys UNION SELECT k FROM urgent_keys)
UNION ALL SELECT 'union_all', count(*) FROM (SELECT k FROM building_keys UNION ALL SELECT k FROM urgent_keys)
UNION ALL SELECT 'intersect', count(*) FROM (SELECT k FROM building_keys INTERSECT SELECT k FROM urgent_keys)
UNION ALL SELECT 'except', count(*) FROM (SELECT k FROM building_keys EXCEPT SELECT k FROM urgent_keys)
UNION ALL SELECT 'distinct', count(*) FROM (SELECT DISTINCT k FROM urgent_keys)
