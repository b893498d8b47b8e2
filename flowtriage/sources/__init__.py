"""Readers and writers: stored tables, CSV exports, forests and JSON reports."""
