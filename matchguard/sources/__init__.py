"""Typed readers and writers: input tables, raw API payloads, CSV and JSON outputs."""
