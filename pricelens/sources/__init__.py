"""Readers and writers: stored tables, fetch logs, datasets and workbooks."""
