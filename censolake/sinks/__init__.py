"""Writers: exports, publications, staging files and loaded tables."""
