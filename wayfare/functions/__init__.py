"""Column expressions: times, text fields, distances and sequence lookups."""
