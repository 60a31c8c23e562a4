"""Column expressions: exact money arithmetic, calendar helpers and JSON field access."""
