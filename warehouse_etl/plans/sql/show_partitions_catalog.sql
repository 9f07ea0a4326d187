SELECT DISTINCT 'run_date=' || coalesce(nullif(run_date, ''), '__HIVE_DEFAULT_PARTITION__') AS partition FROM run_log
