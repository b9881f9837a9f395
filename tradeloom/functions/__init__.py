"""Column expressions for string parsing, UTC time arithmetic, JSON and XML."""
