"""Generic DataFrame operators: dedup, rolling windows, table writes, checks."""
