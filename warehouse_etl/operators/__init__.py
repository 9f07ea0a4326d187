"""Reusable operators: table writes, SQL job runner, run-log reduction, interval, ordered and graph operators, keyed upserts."""
