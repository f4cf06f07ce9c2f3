"""Readers and writers: stored tables, CSV and text datasets, workbooks, the catalog."""
