"""Typed readers and writers: stored tables, uploaded text lines and streams."""
