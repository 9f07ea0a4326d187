"""Structured Streaming sources and sinks for landing messages and files."""
