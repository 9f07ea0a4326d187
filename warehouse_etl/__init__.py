"""Warehouse ETL on Spark: loaders, table writes, SQL jobs, UDF registration, streams and ETL reports."""
