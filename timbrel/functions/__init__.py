"""Building blocks of the operators: SQL expression builders and small NumPy helpers that run inside tasks."""
