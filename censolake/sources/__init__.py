"""Readers: published files, archives, dBase and CSV tables, workbooks, staging."""
