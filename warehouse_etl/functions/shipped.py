"""The UDF module shipped with the job runner: plain Python functions callable from SQL jobs."""

from __future__ import annotations


def add(v1, v2):
    """Python ``+`` of two values: numbers add, strings and arrays concatenate, NULL gives NULL."""
    if v1 is None or v2 is None:
        return None
    return v1 + v2
