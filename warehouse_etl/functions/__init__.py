"""Column functions and UDF support: strict JSON typing on variants, the shipped UDF module and its registry."""
