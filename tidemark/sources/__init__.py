"""Readers for files, archives, paged APIs and catalogs, and the sinks."""
