"""DataFrame-in, DataFrame-out operators over catalogs, records, cells and files."""
