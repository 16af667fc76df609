"""Operators for preparing text corpora: language, quality, duplicates, contamination, licences, pages and mixing."""
