SELECT DISTINCT 'o_orderstatus=' || coalesce(o_orderstatus, '__HIVE_DEFAULT_PARTITION__') AS partition FROM orders
