"""Table schemas, readers, result storage and scratch space."""
