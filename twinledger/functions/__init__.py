"""Column expressions for timestamps, names and ids, CSV records and audit columns."""
