SELECT p_partkey, upper(p_brand) AS brand, CAST(p_size AS BIGINT) AS size,
       CASE WHEN p_retailprice >= 1500 THEN 'premium' WHEN p_retailprice >= 1000 THEN 'standard' ELSE 'budget' END AS price_band
FROM part
WHERE p_type IN ('ECONOMY', 'PROMO', 'SMALL') AND p_size BETWEEN 5 AND 30 AND p_name LIKE '%ring%' AND p_brand IS NOT NULL
