"""Typed readers of stored tables and landed inputs, and the writers of job outputs."""
